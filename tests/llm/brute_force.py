"""Brute-force reference implementations of the operators. Texts must be in ascending id order."""

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import md5

from xxhash import xxh64_intdigest


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def dedup_lines(texts: dict, min_docs: int = 3, min_length: int = 20) -> dict:
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    result = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(doc_ids_by_line[normalize(line)]) < min_docs
            or max(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        result[doc_id] = len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
    return result


def fingerprint(text: str, width: int = 4) -> int:
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(" ".join(tokens[i : i + width]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(nodes, is_adjacent) -> dict:
    roots = {}
    for root in sorted(nodes):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            unvisited = [
                other
                for other in nodes
                if other not in roots and is_adjacent(node, other)
            ]
            roots.update(dict.fromkeys(unvisited, root))
            queue += unvisited
    return roots


def simhash_groups(texts: dict, radius: int = 4) -> dict:
    hashes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    roots = components(
        hashes, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= radius
    )
    return {doc_id: (hashes[doc_id], roots[doc_id]) for doc_id in texts}


def contamination(
    texts: dict, items: list, width: int = 5, threshold: float = 0.8
) -> Counter:
    def tokenize(text):
        return re.findall(
            r"[^\W_]+", re.sub("[\u4e00-\u9fff]", r" \g<0> ", text or "").lower()
        )

    @cache
    def get_shingles(text, width):
        tokens = tokenize(text)
        return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}

    queries = [
        (item_id, text, min(len(tokenize(text)), width) or 1)
        for item_id, text in set(items)
    ]
    return Counter(
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, text in texts.items()
        for item_id, item_text, n in queries
        for item_shingles, doc_shingles in [
            (get_shingles(item_text, n), get_shingles(text, n))
        ]
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    )


def dedup_passages(texts: dict, window: int = 50) -> dict:
    first_doc_by_passage, result = {}, {}
    for doc_id, text in texts.items():
        tokens, removed_positions = words(text), set()
        for i in range(len(tokens) - window + 1):
            if (
                first_doc_by_passage.setdefault(
                    " ".join(tokens[i : i + window]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(i, i + window))
        kept_words = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        result[doc_id] = len(tokens), len(removed_positions), " ".join(kept_words)
    return result


def dedup_bytes(texts: dict, length: int = 400) -> dict:
    def hash_substrings(data):
        return (
            md5(data[i : i + length]).digest() for i in range(len(data) - length + 1)
        )

    counts = Counter(
        digest for text in texts.values() for digest in hash_substrings(text.encode())
    )
    result = {}
    for doc_id, text in texts.items():
        data = text.encode()
        mask = bytearray(len(data))
        for i, digest in enumerate(hash_substrings(data)):
            if counts[digest] > 1:
                mask[i : i + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        result[doc_id] = (
            len(data),
            len(data) - len(deduped),
            len(re.findall(b"x+", mask)),
            deduped,
        )
    return result
