"""Column expressions: vector arithmetic, ranking metrics and text helpers."""
