-- Rows written by both jobs of the daily run, per dataset.
SELECT * FROM @@fleet_kpi_job@@
UNION ALL
SELECT * FROM @@customer_kpi_job@@
