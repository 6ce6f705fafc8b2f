"""IPv4 address parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def ipv4_value(col: str | Column) -> Column:
    """The 32-bit number of a dotted IPv4 address, else NULL.

    The text must be exactly four dot-separated decimal numbers 0-255: no
    spaces, signs or other characters.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, r"\.")
    octets = [F.try_element_at(parts, F.lit(i + 1)).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
             + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(c.rlike(_DOTTED) & in_range, value)


def label_location(label: str | Column, unknown: str = "未知",
                   private_city: str = "内网IP") -> tuple[Column, Column]:
    """(province, city) from a ``country|area|province|city|isp`` label.

    Labels with fewer than five fields, or whose city is the private-network
    marker, give ``unknown`` for both.
    """
    c = F.col(label) if isinstance(label, str) else label
    fields = F.split(c, r"\|", -1)
    usable = (F.size(fields) >= 5) & (F.try_element_at(fields, F.lit(4)) != F.lit(private_city))
    province = F.when(usable, F.try_element_at(fields, F.lit(3))).otherwise(F.lit(unknown))
    city = F.when(usable, F.try_element_at(fields, F.lit(4))).otherwise(F.lit(unknown))
    return province, city
