"""Column expressions and business constants shared by every operator."""
