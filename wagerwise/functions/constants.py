"""Business constants of the retention model.

These are defaults; every operator takes them as keyword arguments so a caller
can change them without editing code.
"""

from __future__ import annotations

import datetime as _dt

# Reporting time used for recency.  Bets fall in the first half of 2026.
AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)

# A customer is inactive ("at risk") after more than this many whole days.
INACTIVE_DAYS = 45

# Loss threshold of the revenue-at-risk report (P&L strictly below it).
BIG_LOSS = -200

# Sports of the odds feed, in the order they are fetched.
FEED_SPORTS = (
    "americanfootball_nfl",
    "basketball_nba",
    "soccer_epl",
    "baseball_mlb",
    "icehockey_nhl",
)

# Short sport codes used in customer profiles, in canonical spelling.
SPORT_CODES = ("NFL", "NBA", "Soccer", "MLB", "NHL")

# Lowest decimal odds a bet can be settled at.
ODDS_FLOOR = "1.01"

# Weights of the fixed-weight churn score: intercept, then one weight per
# standardised behaviour feature.
SCORE_INTERCEPT = -1.2
SCORE_WEIGHTS = (
    ("days_since_last_bet", 0.8),
    ("total_pnl", -0.7),
    ("total_bets", -0.5),
    ("win_rate", -0.5),
    ("support_tickets", 0.4),
    ("tenure_days", -0.3),
    ("bet_frequency", -0.3),
    ("promo_bets_pct", 0.2),
    ("final_balance", -0.2),
)

# Risk tiers: right-closed probability ranges (lower, upper, name).
RISK_TIERS = (
    (0.0, 0.3, "Low Risk"),
    (0.3, 0.6, "Medium Risk"),
    (0.6, 1.0, "High Risk"),
)

# The model's inputs, in order.
NUMERIC_FEATURES = (
    "tenure_days",
    "age",
    "total_bets",
    "total_staked",
    "avg_stake",
    "max_stake",
    "total_pnl",
    "win_rate",
    "days_since_last_bet",
    "active_days_span",
    "bet_frequency",
    "support_tickets",
    "promo_bets_pct",
    "unique_sports",
    "avg_odds",
    "final_balance",
    "min_balance",
    "max_balance",
    "used_signup_bonus",
    "responsible_gambling_flags",
)
CATEGORICAL_FEATURES = (
    "gender",
    "state",
    "preferred_sport",
    "bet_type_preference",
    "deposit_method",
)
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "churned"
SEED = 42

# Profile columns of a customer, in declared order.
PROFILE_COLUMNS = (
    "customer_id",
    "signup_date",
    "tenure_days",
    "age",
    "gender",
    "state",
    "preferred_sport",
    "bet_type_preference",
    "deposit_method",
    "used_signup_bonus",
)
