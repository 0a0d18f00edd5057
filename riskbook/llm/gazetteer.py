"""Names of persons and places, as they are written within texts.

Names that are also common English words at the start of a sentence, such as Mark, Will or Reading, are left out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

#: Names that a gazetteer can hold, as all of them go to every task.
MOST_NAMES = 1_000_000


class Names(NamedTuple):
    """First names of persons, and names of places of one or two words."""

    persons: frozenset[str]
    places: frozenset[str]


def names_from(table: DataFrame) -> Names:
    """The gazetteer in a table of ``kind`` (person or place) and ``name``, with at most MOST_NAMES rows."""
    rows = table.where("name IS NOT NULL").select("kind", "name").distinct().limit(MOST_NAMES + 1).collect()
    if len(rows) > MOST_NAMES:
        raise ValueError(f"a gazetteer has at most {MOST_NAMES} names")
    return Names(*(frozenset(r["name"] for r in rows if r["kind"] == kind) for kind in ("person", "place")))


FIRST_NAMES = frozenset("""
Aaron Abigail Adam Adrian Ahmed Aisha Alan Albert Alejandro Alexander Alexandra Alfred Ali Alice Amanda Amelia Amy Ana Andrea
Andreas Andrew Angela Anita Anna Anne Anthony Antonio Arthur Barbara Beatrice Benjamin Bernard Beth Brandon Brenda Brian Bruno
Camille Carl Carla Carlos Carmen Carol Caroline Catherine Charles Charlotte Chen Christian Christina Christine Christopher Claire
Clara Claudia Cynthia Daniel Daniela David Deborah Denise Dennis Diana Diego Dmitri Donald Donna Dorothy Douglas Edward Elena
Elizabeth Emily Emma Eric Erika Ethan Eva Fatima Felix Fernando Florian Francesca Francisco Frederick Gabriel Gabriela George Gerald
Giovanni Giulia Gloria Gregory Hannah Hans Harold Hassan Heather Heidi Helen Henry Hiroshi Ibrahim Igor Ingrid Irina Isabella Ivan
Jacob James Jane Janet Jason Javier Jean Jeffrey Jennifer Jeremy Jessica Joan Johannes John Jonathan Jorge Joseph Joshua Juan Judith
Julia Julie Karen Katherine Kathleen Keiko Kenneth Kevin Klaus Kumar Larry Laura Lauren Leonard Linda Lisa Louis Louise Lucas Lucia
Luis Magdalena Manuel Marco Margaret Maria Marie Marta Martha Martin Mary Matthew Mehmet Melissa Michael Michelle Miguel Mohamed
Mohammed Monica Nancy Natalia Natasha Nathan Nicholas Nicole Nikolai Nina Olga Oliver Olivia Omar Oscar Pablo Pamela Patricia Patrick
Paul Paula Pedro Peter Philip Pierre Priya Rachel Raj Ralph Raymond Rebecca Ricardo Richard Robert Roberto Roger Ronald Rosa Ruth
Ryan Samantha Samuel Sandra Sarah Sergei Sharon Simon Sofia Sophia Sophie Stefan Stephanie Stephen Steven Susan Svetlana Teresa Theresa
Thomas Timothy Valentina Vanessa Victoria Vincent Vladimir Walter Wei William Yasmin Yuki Yusuf Zoe""".split())

PLACES = frozenset(name.strip() for name in """
Amsterdam, Ankara, Argentina, Athens, Atlanta, Auckland, Australia, Austria, Baghdad, Bangkok, Barcelona, Beijing, Belgium, Berlin,
Birmingham, Bogota, Boston, Brazil, Brussels, Bucharest, Budapest, Buenos Aires, Cairo, California, Canada, Cape Town, Caracas, Chicago,
Colombia, Copenhagen, Dallas, Delhi, Denmark, Denver, Detroit, Dubai, Dublin, Edinburgh, Egypt, England, Ethiopia, Finland, Florida,
France, Frankfurt, Geneva, Germany, Glasgow, Greece, Hamburg, Hanoi, Havana, Helsinki, Hong Kong, Houston, Hungary, Iceland, India,
Indonesia, Iran, Iraq, Ireland, Israel, Istanbul, Italy, Jakarta, Japan, Jerusalem, Johannesburg, Karachi, Kenya, Kiev, Kyiv, Lagos, Lima,
Lisbon, Liverpool, London, Los Angeles, Madrid, Manchester, Manila, Melbourne, Mexico City, Miami, Milan, Montreal, Morocco, Moscow,
Mumbai, Munich, Nairobi, Netherlands, New Delhi, New York, New Zealand, Nigeria, Norway, Osaka, Oslo, Pakistan, Paris, Peru, Philadelphia,
Philippines, Poland, Portugal, Prague, Romania, Rome, Russia, San Francisco, Santiago, Sao Paulo, Scotland, Seattle, Seoul, Shanghai,
Singapore, South Africa, Spain, Stockholm, Sweden, Switzerland, Sydney, Taiwan, Tehran, Texas, Thailand, Tokyo, Toronto, Tunisia, Ukraine,
Vancouver, Venezuela, Vienna, Vietnam, Warsaw, Washington, Zurich""".replace("\n", " ").split(","))

#: The names to look for when no others are given.
LISTED = Names(FIRST_NAMES, PLACES)
