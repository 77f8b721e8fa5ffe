"""Pure Python reference implementations that are slow but easy to verify."""

from __future__ import annotations

from collections.abc import Iterable


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, costs[0] = costs[0], i
        for j, y in enumerate(b, 1):
            diagonal, costs[j] = costs[j], min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (x != y)
            )
    return costs[-1]


def trigram_similarity(a: str, b: str) -> float:
    """Return the Jaccard similarity of two strings' trigram sets, or 0 if both sets are empty."""
    x, y = (
        {text[start : start + 3] for start in range(len(text) - 2)} for text in (a, b)
    )
    return len(x & y) / len(x | y) if x | y else 0.0


def components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components with at least two nodes."""
    component_by_node: dict[object, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {nodes for nodes in component_by_node.values() if len(nodes) > 1}


def parse_csv_records(lines: list[str], delimiter: str = ",") -> list[tuple[int, str]]:
    """Return (first line number, record) pairs, joining lines only if they form a valid multiline record."""
    records, start = [], 0
    while start < len(lines):
        line, end = lines[start], start + 1
        # While only a closing quote is missing, parse the next line as a continuation of the quoted cell.
        while (
            end < len(lines)
            and not parse_csv_cells(line, delimiter)
            and parse_csv_cells(f'{line}"', delimiter)
        ):
            line, end = f'"{lines[end]}', end + 1
        end = end if parse_csv_cells(line, delimiter) else start + 1
        records.append((start + 1, "\n".join(lines[start:end])))
        start = end
    return records


def parse_csv_cells(record: str, delimiter: str = ",") -> list[str] | None:
    """Parse a record into cell values one character at a time. Return None if its quoting is malformed."""
    cells, state = [""], "start"
    for character in record:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                cells[-1] += character
        elif character == delimiter:
            cells.append("")
            state = "start"
        elif character == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            cells[-1] += character
            state = "plain"
    return None if state == "quoted" else cells
