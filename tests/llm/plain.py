"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(items, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def remove_repeated_spans(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc ID, size in bytes, removed spans, retained bytes) for each document."""
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        c[i : i + width] for c in contents for i in range(len(c) - width + 1)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if counts[content[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        retained = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append((doc_id, len(content), spans, retained))
    return results


def detect_contamination(
    rows: list[tuple], items: list[tuple], width: int = 13
) -> list[tuple]:
    """Return (doc ID, word count, matched word count, item IDs, contaminated) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize_words(text):
            for ngram in windows(tokens, min(width, len(tokens))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = []
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                tuple(sorted(item_ids)),
                contaminated,
            )
        )
    return results


def components(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Cluster documents into connected components by Jaccard similarity.

    Return (doc ID, shingle count, minimum ID in the component, component size) per document.
    """
    shingles = []
    for _, text in rows:
        tokens = words(lower(text))
        shingles.append(
            set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        )
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    groups = {index: {index} for index in range(len(rows))}
    for a, b in combinations(sorted(groups, key=lambda index: len(shingles[index])), 2):
        if (
            shingles[a]
            and groups[a] is not groups[b]
            and denominator * len(shingles[a]) >= numerator * len(shingles[b])
        ):
            overlap = len(shingles[a] & shingles[b])
            if denominator * overlap >= numerator * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    results = []
    for index, group in groups.items():
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        results.append(
            (rows[index][0], len(shingles[index]), min(ids, default=None), len(group))
        )
    return results


def remove_shared_lines(rows: list[tuple]) -> list[tuple]:
    """Return (doc ID, deduplicated text, line count, dropped line count) for each document."""

    def normalize_line(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) > 2
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if max_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 5))
    starts = [
        start for start, ngram in enumerate(windows(tokens, 5)) if counts[ngram] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(5)}),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (PII type, start, end) for each regex match that passes validation."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        reversed_digits = enumerate(extract_digits(match)[::-1])
        luhn_digits = [
            sum(divmod(digit * 2, 10)) if i % 2 else digit
            for i, digit in reversed_digits
        ]
        return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def phrase_counts(rows: list[tuple], max_words: int = 5) -> tuple[Counter, Counter]:
    """Return the n-gram counts and the total word count for each language."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            totals[lang or "und"] += len(tokens)
            for size in range(1, max_words + 1):
                counts.update((lang or "und", ngram) for ngram in windows(tokens, size))
    return counts, totals


def find_collocations(rows: list[tuple], min_count: int, best: int) -> list[tuple]:
    """Return the top ``best`` collocations for each language.

    Each row is (language, rank, phrase, count, left count, right count, total words, score).
    """
    counts, totals = phrase_counts(rows)
    results = []
    for lang, n in totals.items():
        frequent = {
            ngram: count
            for (ngram_lang, ngram), count in counts.items()
            if ngram_lang == lang and count >= min_count
        }
        scored = []
        for ngram, count in frequent.items():
            extension_counts = (
                c
                for other, c in frequent.items()
                if other != ngram and ngram in windows(other, len(ngram))
            )
            if len(ngram) > 1 and max(extension_counts, default=0) < count:
                split_counts = [
                    (frequent[ngram[:i]], frequent[ngram[i:]])
                    for i in range(1, len(ngram))
                ]
                splits = [
                    (*pair, n, 1000 * count * n // (pair[0] * pair[1]))
                    for pair in split_counts
                ]
                scored.append(
                    (" ".join(ngram), count, *min(splits, key=lambda split: split[-1]))
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[:best], start=1)
        ]
    return results


def conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Map each conversation ID to its (role, text) pairs in turn order."""
    turns_by_conv = defaultdict(list)
    turns = (
        (c, t is not None, t or 0, role or "", text or "") for c, t, role, text in rows
    )
    for conv_id, _, _, role, text in sorted(turns):
        turns_by_conv[conv_id].append((role, text))
    return dict(turns_by_conv)


def trie(turns_by_conv: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one row per node.

    Each row is (minimum conversation ID, depth, parent's minimum conversation ID, conversation
    count, child count, leaf count, bytes saved, digest of the IDs that end at the node).
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(turns_by_conv.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    results = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_prefix[o]) - 1) * len(o[-1][1].encode()) for o in subtree if o
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(turns_by_conv[conv_id]) == len(node)
        )
        position = ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
        )
        results.append((*position, *counts, saved_bytes, sha256(terminal_ids)))
    return results
