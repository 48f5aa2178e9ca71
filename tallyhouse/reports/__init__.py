"""Reports over the staging tables: KPIs, dashboards, customer and product analyses, and approximate metrics."""
