"""Credit register analytics: month-over-month trends, client exposure, id chains and approximate statistics."""
