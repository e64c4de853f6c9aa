"""seatshare: measure how fairly seats (or any allocated resource) track population.

DataFrame-to-DataFrame jobs on Spark: tidy census, seat and roster tables,
join seats to population, compute shares and representation indices per
period, band and rank the units, and return map- and chart-ready tables.
"""

__version__ = "0.1.0"
