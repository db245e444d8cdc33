"""Slow, simple reference implementations of the operators. They share no code with the library."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def ranks(name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    lines = Path(get_tokenizer_path(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def byte_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name,
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks(name),
        special_tokens={},
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_texts(
    texts: list[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    return [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def as_uint32(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    distances = np.linalg.norm(
        np.array([*vectors.values()], float) - vectors[query_id], axis=1
    )
    return sorted(
        (d, vec_id) for d, vec_id in zip(distances, vectors) if vec_id != query_id
    )[:k]


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(list(fingerprints), edges)


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda m: len(m[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def rule_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def span_list(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
