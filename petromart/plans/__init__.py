"""Jobs: the loaders, KPI refreshes, reports, audits and analytics built from the operators."""
