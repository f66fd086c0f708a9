"""Table builders: the star schema, keyed play tables, arrivals mart, reports and jobs."""
