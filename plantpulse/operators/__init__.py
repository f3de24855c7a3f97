"""DataFrame -> DataFrame operators: KPIs, lags, ordering, label index, metrics."""
