"""Region rules: split a free-text place into country, province and city.

The rules are tested in order and the first match wins; whatever a rule leaves
unset is ``unknown``.  A marker character (省 province, 市 city, 区 district,
县 county) counts only when it is not the first character of the text it is
searched in; only a 市 right after the 省 counts too.

1. empty, 局域网 (LAN), or text starting with CZ88 once trimmed: 中国 / 上海市
2. 省 after the first character: 中国, province through 省, city after it through the next 市
3. a single character: all unknown
4. starts with 内蒙: 中国 / 内蒙古自治区, city through the first 市 after dropping 3 characters
5. starts with 广西, 西藏, 宁夏 or 新疆: 中国 / those two characters, city through 市 after dropping 2
6. starts with 上海, 北京, 重庆 or 天津: 中国 / those two + 市, city through 区 (else 县) after dropping 3
7. starts with 香港 or 澳门: 中国 / those two + 特别行政区
8. anything else: the whole text is the country
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
CHINA = "中国"
LAN = "局域网"
DEFAULT_LAN_PROVINCE = "上海市"  # where the LAN and CZ88 placeholders are placed

# Autonomous regions named by their first two characters.
TWO_CHAR_REGIONS = ("广西", "西藏", "宁夏", "新疆")
# Municipalities: the two-character prefix plus 市 is the province.
MUNICIPALITIES = ("上海", "北京", "重庆", "天津")
# Special administrative regions: prefix plus 特别行政区.
SPECIAL_REGIONS = ("香港", "澳门")
INNER_MONGOLIA_PREFIX = "内蒙"
INNER_MONGOLIA = "内蒙古自治区"

# Marker characters.
PROVINCE, CITY, DISTRICT, COUNTY = "省", "市", "区", "县"


def _through(text: Column, marker: str, first: int = 2) -> Column:
    """Text up to and including ``marker`` when that is character ``first`` or a later one, else null."""
    pos = F.locate(marker, text)
    return F.when(pos >= first, F.substring(text, F.lit(1), pos))


def _tail(text: Column, drop: int) -> Column:
    """Text after its first ``drop`` characters; null when too short to drop from."""
    return F.when(F.length(text) >= drop, F.substring(text, drop + 1, 1 << 30))


def normalize(location: Column, lan_province: str = DEFAULT_LAN_PROVINCE) -> Column:
    """A struct (country, province, city) for a place text."""
    loc = location
    unknown = F.lit(UNKNOWN)
    head2 = F.substring(loc, 1, 2)
    prov_pos = F.locate(PROVINCE, loc)
    after_prov = F.substring(loc, prov_pos + 1, 1 << 30)

    def region(country, province=unknown, city=unknown):
        return F.struct(
            F.coalesce(country, unknown).alias("country"),
            F.coalesce(province, unknown).alias("province"),
            F.coalesce(city, unknown).alias("city"),
        )

    tail3 = _tail(loc, 3)
    tail2 = _tail(loc, 2)
    municipal_city = F.coalesce(_through(tail3, DISTRICT), _through(tail3, COUNTY))
    return (
        F.when(
            loc.isNull() | (loc == "") | (loc == LAN) | F.trim(loc).startswith("CZ88"),
            region(F.lit(CHINA), F.lit(lan_province)),
        )
        .when(
            prov_pos > 1,
            region(F.lit(CHINA), F.substring(loc, F.lit(1), prov_pos), _through(after_prov, CITY, first=1)),
        )
        .when(F.length(loc) == 1, region(unknown))
        .when(
            loc.startswith(INNER_MONGOLIA_PREFIX),
            region(F.lit(CHINA), F.lit(INNER_MONGOLIA), _through(tail3, CITY)),
        )
        .when(head2.isin(*TWO_CHAR_REGIONS), region(F.lit(CHINA), head2, _through(tail2, CITY)))
        .when(
            head2.isin(*MUNICIPALITIES),
            region(F.lit(CHINA), F.concat(head2, F.lit(CITY)), municipal_city),
        )
        .when(
            head2.isin(*SPECIAL_REGIONS),
            region(F.lit(CHINA), F.concat(head2, F.lit("特别行政区"))),
        )
        .otherwise(region(loc))
    )
