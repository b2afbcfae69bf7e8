"""velostar: a Spark warehouse load and report library for a bicycle maker's order system.

Raw order, customer, product and employee extracts are cleaned, shaped into a star schema
(calendar, customer, product and employee dimensions plus a sales fact) and published as one
consistent version. Reports, audits, forecasts and streaming jobs run on that star.
"""
