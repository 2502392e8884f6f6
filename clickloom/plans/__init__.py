"""DataFrame utilities for scalable joins, ranking and materialization of intermediate results."""
