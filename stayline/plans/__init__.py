"""Query plan building blocks for large, skewed tables, shared by the operators."""
