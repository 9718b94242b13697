"""Default parameter values for the reports."""

COMPETITION = "English Premier League"
SEASON = "2017-2018"
SALES_YEARS = (2006, 2015)
