"""Writers for reject sets, KPI tables and exports, and catalog registration."""
