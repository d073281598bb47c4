"""Exact neighbour search where no cell can be left out: few copies of the rows travel, and rounding loses no neighbour."""

import numpy as np

import wagerwise.operators.oversample as OV


def test_rows_ask_many_cells_in_few_copies(spark, monkeypatch):
    monkeypatch.setattr(OV, "BLOCK", 10)
    copies, cut = [], OV.cut_lineage

    def counted(df):
        done = cut(df)
        if "far" in df.columns:
            copies.append(done.count())
        return done

    monkeypatch.setattr(OV, "cut_lineage", counted)
    x = np.random.default_rng(1).normal(size=(400, 12))
    # Far from the origin, single precision can't tell the nearest rows apart.
    x[:, 0] += 3000
    x[7] = x[8]
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    found = {r["id"]: [n["d"] for n in r["nbrs"]] for r in OV.nearest_neighbours(points.repartition(4), 5).collect()}
    apart = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    np.fill_diagonal(apart, np.inf)
    assert len(found) == 400
    assert all(np.allclose(found[i], np.sort(apart[i])[:5]) for i in range(400))
    # About 40 cells of one to three blocks each, asked eight blocks at a time.
    assert copies[-1] <= 400 * 12
