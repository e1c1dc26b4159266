"""Pure-Python reference implementations of the operators."""

import re
import string
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(members): min(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }
    return {node: min_nodes[id(members)] for node, members in components.items()}


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (src, dst)
        for src, dst in combinations(shingle_sets, 2)
        if shingle_sets[src]
        and 100 * len(shingle_sets[src] & shingle_sets[dst])
        >= 80 * len(shingle_sets[src] | shingle_sets[dst])
    ]
    return find_connected_components(shingle_sets, edges)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
