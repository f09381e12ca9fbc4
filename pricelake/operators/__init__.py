"""DataFrame operators: joins, clean-up filters, quantiles, reports, requests and landing."""
