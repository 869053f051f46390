"""IPv4 text <-> unsigned 32-bit number, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
MAX_IPV4 = 4294967295


def ip_to_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for four dotted decimals 0-255, else null."""
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).cast("long") for i in range(4)]
    in_range = F.greatest(*octets) <= 255
    number = (
        F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    )
    return F.when(ip.rlike(IPV4_SHAPE) & in_range, number)


def number_to_ip(n: Column) -> Column:
    """Dotted decimal of an unsigned 32-bit number, without leading zeros."""
    return F.concat_ws(
        ".",
        *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)],
    )


def bucket16(n: Column) -> Column:
    """The /16 block of an address, clamped to the IPv4 space so odd values stay bounded."""
    clamped = F.least(F.greatest(n, F.lit(0)), F.lit(MAX_IPV4))
    return F.shiftright(clamped, 16).cast("int")
