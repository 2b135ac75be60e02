"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import parse_qs, urljoin, urlsplit


def read_csv(body: str) -> tuple[str, list[list[str]]]:
    """Parse CSV text character by character and return its load status and records, header first."""
    records = []
    fields = [""]
    line = ""
    state = "start"
    for character in body.lstrip("\N{BYTE ORDER MARK}") + "\n":
        line += character
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            fields.append("")
            state = "start"
        elif character in "\r\n":
            if line.strip(" \t\r\n"):
                records.append(fields)
            fields, line, state = [""], "", "start"
        else:
            fields[-1] += character
            state = "plain"
    if state == "quoted":
        return "open_quote", []
    if not records:
        return "empty", []
    return (
        ("long_row", [])
        if max(map(len, records)) > len(records[0])
        else ("loaded", records)
    )


def numbered(headers: list[str]) -> list[str]:
    suffixes = [headers[:index].count(header) for index, header in enumerate(headers)]
    return [
        f"{header}.{suffix}" if suffix else header
        for header, suffix in zip(headers, suffixes)
    ]


def made_unique(headers: list[str]) -> list[str]:
    names = []
    for header in headers:
        name, suffix = header, 0
        while name in names or suffix and name in headers:
            suffix += 1
            name = f"{header}.{suffix}"
        names.append(name)
    return names


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        self.hrefs += [
            value for name, value in attrs if tag == "a" and name == "href" and value
        ][:1]


def count_pages_per_link(pages: list[dict]) -> Counter:
    counts = Counter()
    for page in pages:
        parser = _AnchorParser()
        parser.feed(page["html"] or "")
        counts.update(
            {
                urljoin(page["base_url"], href)
                for href in parser.hrefs
                if "type=totalSpend" in href
            }
        )
    return counts


def build_manifest(pages: list[dict]) -> list[dict]:
    def slugify_param(url: str, name: str, default: str) -> str:
        value = parse_qs(urlsplit(url).query).get(name, [default])[0]
        return "_".join(re.findall("[A-Za-z0-9]+", value)).lower() or "unknown"

    return [
        {
            "source_url": url,
            "link_no": link_no,
            "source_file": f"annual_{slugify_param(url, 'type', 'totalSpend')}_{slugify_param(url, 'year', f'file_{link_no:02}')}.csv",
        }
        for link_no, url in enumerate(
            sorted(count_pages_per_link(pages), reverse=True), start=1
        )
    ]


def edit_distance(first: str, second: str) -> int:
    costs = list(range(len(second) + 1))
    for row, a in enumerate(first, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(second):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (a != b),
                )
            )
    return costs[-1]


def bfs_distances(start: object, neighbours: dict) -> dict:
    """Return the hop count from `start` to each reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
