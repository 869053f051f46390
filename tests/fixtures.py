"""Small hand-made inputs shared by tests (addresses are documentation ranges)."""

from __future__ import annotations

from conftest import log_line

# Agents 0-6 and their expected (browsername, browserversion, osname, osversion).
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/60.0.1 Safari/537.36 SE 2.X MetaSr 1.0",
     ("Sogou Explorer", "2.X", "Windows", "Windows 10")),
    ("Mozilla/5.0 (Windows NT 6.1) Chrome/72.0.1 Safari/537.36", ("Chrome", "72.0.1", "Windows", "Windows 7")),
    ("Sogou web spider/4.0", ("sogou spider", "4.0", "unknown", "unknown")),
    ("example-client/1.0", ("unknown", "unknown", "unknown", "unknown")),
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 5.1)", ("IE", "8.0", "Windows", "Windows XP")),
    ("Mozilla/5.0 (X11; Linux x86_64) Gecko/20100101 Firefox/64.0", ("Firefox", "64.0", "Linux", "Linux")),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_14) Version/12.0 Safari/605.1", ("Safari", "12.0", "OS X", "OS X")),
]

RULES = [
    ("browser", 1, "Sogou web spider/([0-9.]+)", "sogou spider", None),
    ("browser", 2, "SE ([0-9.X]+) MetaSr", "Sogou Explorer", None),
    ("browser", 3, "Chrome/([0-9.]+)", "Chrome", None),
    ("browser", 4, "Firefox/([0-9.]+)", "Firefox", None),
    ("browser", 5, "MSIE ([0-9.]+)", "IE", None),
    ("browser", 6, "Version/([0-9.]+).*Safari/", "Safari", None),
    ("os", 1, "Windows NT 10[.]0", "Windows", "Windows 10"),
    ("os", 2, "Windows NT 6[.]1", "Windows", "Windows 7"),
    ("os", 3, "Windows NT 5[.]1", "Windows", "Windows XP"),
    ("os", 4, "Mac OS X", "OS X", "OS X"),
    ("os", 5, "Linux", "Linux", "Linux"),
]
RULES_SCHEMA = "kind string, priority int, pattern string, name string, version string"


def dotted(ip: str) -> int:
    a, b, c, d = (int(x) for x in ip.split("."))
    return (a << 24) + (b << 16) + (c << 8) + d


RANGES = [
    (dotted("192.0.2.0"), dotted("192.0.2.127"), "福建省福州市", "电信"),
    (dotted("192.0.2.128"), dotted("192.0.2.255"), "浙江省杭州市", "电信"),
    (dotted("198.51.100.0"), dotted("198.51.100.127"), "广东省东莞市", "移动"),
    (dotted("198.51.100.128"), dotted("198.51.100.255"), "北京市海淀区", "联通"),
    (dotted("203.0.113.0"), dotted("203.0.113.63"), "乌克兰", " CZ88.NET"),
]
RANGES_SCHEMA = "ip_start long, ip_end long, location string, area string"

# One day's requests, made up for the tests: (ip, url, agent index).
SAMPLE = [
    ("198.51.100.200", "/courses/7", 5),
    ("198.51.100.200", "/courses/7?tab=reviews&sort=new", 5),
    ("198.51.100.201", "/cart", 6),
    ("192.0.2.130", "/courses/7", 1),
    ("192.0.2.131", "/courses/12%20beta", 1),
    ("192.0.2.40", "/login", 1),
    ("203.0.113.9", "/robots.txt", 2),
    ("198.51.100.20", "/pay", 1),
]


def sample_lines(day="20240506"):
    """(day, file, line_no, value) rows of the sample requests."""
    rows = []
    for i, (ip, url, agent) in enumerate(SAMPLE, start=1):
        value = log_line(ip, f"06/May/2024:08:{i:02d}:00 +0800", url, AGENTS[agent][0])
        rows.append((day, "access.log", i, value))
    return rows


LINES_SCHEMA = "day string, file string, line_no bigint, value string"
