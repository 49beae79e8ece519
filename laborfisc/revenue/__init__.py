"""Federal tax revenue: a star schema, OLAP views, indicators and seasonality.

Reports read a long-format table with `bk_tributo`, `descricao`, `valor` and their grouping keys.
They accept any grain, from individual facts (`star.denormalize`) to aggregates
(`staging.tax_totals`, `star.monthly_totals`). Entry points are in `jobs`.
"""
