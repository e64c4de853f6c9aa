"""Share out the seats of many houses by the method of equal proportions.

Every unit of a house gets one seat; each further one goes to the unit with the highest
``people / sqrt(s * (s + 1))`` at its ``s`` seats so far.  Dealing seats one by one would need
a loop per house.  Here two divisors enclose the one that fills the house:

* at ``total people / seats left`` the units' quotients claim no more seats than there are;
* at a divisor smaller by one and a half seats per unit they claim at least as many.

The claims are added up at evenly spaced steps between the two.  Seats claimed where the house
still has enough are certain, and no unit gets more than it claims where the house is short.
Only the few seats between these steps (about one for every three units, however large the
house) are listed and ranked, over as many tasks as they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatshare.operators.ranking import number_rows
from seatshare.operators.totals import attach_group_aggregates
from seatshare.sources.tables import cut_lineage

# Steps between the two divisors: more of them leave fewer seats to rank, but are more sums per house.
STEPS = 16


def claimed(quotient: Column) -> Column:
    """The most seats ``s`` with ``s * (s + 1) <= quotient ** 2``."""
    return F.floor(F.sqrt(quotient * quotient + 0.25) - 0.5)


def squared_priority(people: str, seats: str) -> tuple[Column, Column]:
    """``people ** 2 / (seats * (seats + 1))`` as a whole number and a fraction below 1.

    Apart, they tell any two such values apart for up to 10 ** 16 people and 30,000 seats of
    one unit; one decimal would run out of digits.
    """
    count, held = F.col(people).cast("decimal(19,0)"), F.col(seats).cast("decimal(8,0)")
    square, shares = count * count, (held * (held + 1)).cast("decimal(17,0)")
    rest = (square % shares).cast("decimal(17,0)")
    return (square - rest) / shares, rest / shares


def equal_proportions(
    units: DataFrame, house: list[str], unit: str, people: str, seats: str, name: str, size: str = "house_size"
) -> DataFrame:
    """Add each unit's fair share (``name``) of its house's seats and their number (``size``).

    ``units`` has one row per ``unit`` of each ``house`` (key columns, not null), with
    ``people`` and ``seats`` above 0; the sum of ``seats`` is shared out.  Ties go to more
    people, then to the smaller ``unit``.
    """
    totals = {"__people": F.sum(people), "__units": F.count(F.lit(1)), size: F.sum(seats)}
    sized = attach_group_aggregates(cut_lineage(units), house, totals)
    part, left = F.col(people) / F.col("__people"), F.col(size) - F.col("__units")
    width = (1 + 1.5 * F.col("__units")) / STEPS
    # One more step on both sides covers the rounding of the quotients.
    steps = [F.greatest(F.lit(0), left + k * width) for k in range(-1, STEPS + 2)]
    sized = sized.withColumn("__claims", F.array(*[claimed(part * step) for step in steps]))
    sums = F.array(*[F.sum(F.col("__claims")[k]) for k in range(len(steps))])
    sized = attach_group_aggregates(sized, house, {"__dealt": sums})
    enough = F.size(F.filter("__dealt", lambda dealt: dealt <= left))
    sized = cut_lineage(sized.select(
        *units.columns, size, (left - F.col("__dealt")[enough - 2]).alias("__open"),
        F.col("__claims")[enough - 2].alias("__sure"), F.col("__claims")[enough + 1].alias("__most"),
    ))
    contested = sized.where("__most > __sure")
    listed = contested.select(
        *house, unit, people, "__open", F.explode(F.sequence(F.col("__sure") + 1, F.col("__most"))).alias("__held")
    )
    whole, fraction = squared_priority(people, "__held")
    ties = [fraction.desc(), F.desc(people), F.asc(unit)]
    ranked = number_rows(listed, house, whole, True, ties, "__nth", dtype="bigint")
    won = ranked.where("__nth <= __open").groupBy(*house, unit).agg(F.count(F.lit(1)).alias("__won"))
    # Most units have no seat among the ranked ones and need no look-up.
    shared = contested.join(won, [*house, unit], "left").unionByName(
        sized.where("__most = __sure"), allowMissingColumns=True
    )
    fair = 1 + F.col("__sure") + F.coalesce("__won", F.lit(0))
    return shared.select(*units.columns, size, fair.cast("bigint").alias(name))
