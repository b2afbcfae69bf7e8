"""Plans: the warehouse load, the reports and the forecasts built on the star."""
