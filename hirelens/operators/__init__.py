"""DataFrame -> DataFrame steps of the KPI jobs."""
