"""Naive pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
from collections import Counter
from itertools import combinations


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(sequence, width):
    width = min(width, len(sequence))
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
        if width
    ]


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def sha1_base32(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compute_contamination(documents, benchmark_items, ngram_size=13):
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(terms(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    for doc_id, text in documents:
        tokens = terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        digest = sha256(",".join(sorted(matched_ids)))
        yield doc_id, len(tokens), len(matched_positions), len(
            matched_ids
        ), digest, 0 < 20 * len(matched_positions) >= len(tokens)


def archived(pages, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), sha1_base32(payload), *type_and_ref, None


def tokenize_documents(documents, tokenizer):
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            decoded
        )


def compute_quality_metrics(documents):
    for doc_id, text in documents:
        tokens = words(text)
        trigrams = sliding_windows(tokens, 3) if len(tokens) >= 3 else []
        counts = Counter(trigrams)
        dup_positions = {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        lines = [line for line in (text or "").split("\n") if words(line)]
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(tokens) < 50 or 100 * len(dup_positions) > 50 * len(tokens)
        n_dup_lines = len(lines) - len(set(lines))
        yield doc_id, len(tokens), sum(map(len, tokens)), n_symbols, n_dup_lines, len(
            dup_positions
        ), failed


def links(documents, shingle_size=5, threshold_pct=80):
    """Return the shingle sets, and intersection and union sizes for row index pairs that meet the Jaccard threshold."""
    shingle_sets = [
        set(sliding_windows(words(lower(text)), shingle_size)) for _, text in documents
    ]
    edges = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (
                n_union := len(left) + len(right) - n_shared
            ):
                edges[i, j] = n_shared, n_union
    return shingle_sets, edges


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def group_near_duplicates(documents, shingle_size=5, threshold_pct=80):
    documents = sorted(documents, key=lambda row: (row[0] is None, row[0]))
    shingle_sets, edges = links(documents, shingle_size, threshold_pct)
    roots = find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(i for edge in edges for i in edge)
    for i, (doc_id, _) in enumerate(documents):
        yield doc_id, len(shingle_sets[i]), documents[roots[i]][0], degrees[i]


def compute_base_scores(training_documents, documents):
    counts = Counter(
        token for _, text in training_documents for token in [*words(lower(text)), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in documents:
        freqs = [counts[token] for token in [*words(lower(text)), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 1) / total) for count in freqs
        )
