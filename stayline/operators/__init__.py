"""DataFrame transformations for churn analysis. They depend on column roles, but not on storage paths."""
