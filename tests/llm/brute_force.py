"""Brute-force reference implementations of the corpus operators in plain Python."""

import base64
import hashlib
import html
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

from xxhash import xxh64_intdigest

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return (
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        if tokens
        else set()
    )


def components(vertices, edges) -> dict:
    parent = {vertex: vertex for vertex in vertices}

    def find(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {vertex: find(vertex) for vertex in parent}


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if 0
        < 4 * max(len(left_set), len(right_set))
        <= 5 * min(len(left_set), len(right_set))
        if 180 * len(left_set & right_set) >= 80 * (len(left_set) + len(right_set))
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components(shingle_sets, edges).items()
    )


def remove_duplicate_lines(
    texts: dict[int, str | None], min_lines: int, min_single_line_chars: int | None
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(ASCII_WHITESPACE)
        ]
        trimmed = [lines[i].strip(ASCII_WHITESPACE) for i in nonblank_indices]
        duplicate_indices = set()
        for i, line in enumerate(trimmed):
            window_sizes = (
                {min_lines, 1}
                if min_single_line_chars is not None
                and len(line) >= min_single_line_chars
                else {min_lines}
            )
            for size in (size for size in window_sizes if i + size <= len(trimmed)):
                if (window := tuple(trimmed[i : i + size])) in seen:
                    duplicate_indices.update(range(i, i + size))
                seen.add(window)
        stops = [*nonblank_indices[1:], len(lines)]
        dropped_indices = {
            line_no
            for i in duplicate_indices
            for line_no in range(nonblank_indices[i], stops[i])
        }
        result.append(
            (
                doc_id,
                text
                and "\n".join(
                    line for i, line in enumerate(lines) if i not in dropped_indices
                ),
                len(duplicate_indices),
            )
        )
    return result


def find_maximal_repeats(sequences: list[str]) -> list[list[tuple]]:
    """Return each sequence's maximal spans that repeat earlier text, with the position of the first occurrence."""
    first_seen, result = {}, []
    for seq_id, sequence in enumerate(sequences):
        spans = combinations(range(len(sequence) + 1), 2)
        runs = [
            (start, stop, *first_seen.setdefault(sequence[start:stop], (seq_id, start)))
            for start, stop in spans
        ]
        runs = [run for run in runs if run[2:] != (seq_id, run[0])]
        result.append(
            [
                run
                for run in runs
                if sum(start <= run[0] and run[1] <= stop for start, stop, *_ in runs)
                == 1
            ]
        )
    return result


def text_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def remove_duplicate_substrings(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + min_bytes]) for i in range(len(data) - min_bytes + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    result = []
    for data, doc_hashes in zip(encoded, window_hashes):
        spans = []
        for offset in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                    offset + min_bytes,
                )
            )
        bounds = [0, *[bound for span in spans for bound in span], len(data)]
        result.append(
            (
                spans,
                b"".join(
                    data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                ),
            )
        )
    return result


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contamination(
    texts: dict[int, str | None], benchmark_items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = terms(text)
        for i in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[i : i + ngram_size])].add(item_id)
    result = []
    for doc_id, text in sorted(texts.items()):
        tokens = terms(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[i : i + size])) in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        result.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return result


def page_inventory(
    pages: dict[int, str | None], min_revisit_bytes: int = 0
) -> list[tuple]:
    payloads = {
        page_id: (markup or "").encode() for page_id, markup in sorted(pages.items())
    }
    latest_page_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= min_revisit_bytes
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if latest_page_ids.get(payload, page_id) == page_id
            else ("revisit", latest_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def extract_article_text(markup: str | None) -> str:
    """Extract a page's text, assuming a single ``article`` element with only a heading and paragraphs."""
    article = re.search(
        "<article>(.*)</article>", markup or "<article></article>", re.DOTALL
    )[1]
    blocks = [
        html.unescape(re.sub("<[^>]*>", "", part))
        for part in re.split("</?(?:h1|p|br)>", article)
    ]
    return "\n".join(" ".join(block.split()) for block in blocks if block.strip())


def simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    trigrams = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(trigram).encode(), 42) for trigram in trigrams]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints: dict, max_distance: int) -> dict:
    """Map each key to the smallest key in its connected component. Fingerprints must be unsigned."""
    pairs = combinations(fingerprints.items(), 2)
    return components(
        fingerprints,
        [
            (a_key, b_key)
            for (a_key, a), (b_key, b) in pairs
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def spelling_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def align_tokens(
    a_tokens: list[tuple[int, bytes]], b_tokens: list[tuple[int, bytes]]
) -> list[tuple[list, list]]:
    """Group the A and B token IDs between the token boundaries that both tokenizations share."""
    boundaries = [
        list(accumulate((len(data) for _, data in tokens), initial=0))
        for tokens in (a_tokens, b_tokens)
    ]
    a_index, b_index = (
        {offset: i for i, offset in enumerate(offsets)} for offsets in boundaries
    )
    a_ids, b_ids = (
        [token_id for token_id, _ in tokens] for tokens in (a_tokens, b_tokens)
    )
    return [
        (a_ids[a_index[start] : a_index[stop]], b_ids[b_index[start] : b_index[stop]])
        for start, stop in pairwise(sorted(a_index.keys() & b_index.keys()))
    ]


def alignment_summaries(alignments: list[list[tuple[list, list]]]) -> list[tuple]:
    links = [
        [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in doc_groups]
        for doc_groups in alignments
    ]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_count_by_b_id = Counter()
    for (_, b_id), count in counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    result = []
    for doc_groups, doc_links in zip(alignments, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        token_counts = [
            sum(len(group[side]) for group in doc_groups) for side in (0, 1)
        ]
        scores = sum(
            counts[link] == max_count_by_b_id[link[1]] for link in doc_links
        ), sum(map(counts.get, doc_links))
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        result.append((*token_counts, len(doc_groups), len(doc_links), *scores, digest))
    return result


def count_shared_ngrams(texts: list[str | None], ngram_size: int) -> list[int]:
    """Count each text's word n-grams that also occur in another text. Whitespace must match exactly."""
    ngrams = []
    for text in texts:
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        ngrams.append(
            [
                text[first.start() : last.end()]
                for first, last in zip(matches, matches[ngram_size - 1 :])
            ]
        )
    doc_freq = Counter(ngram for doc_ngrams in ngrams for ngram in set(doc_ngrams))
    return [sum(doc_freq[ngram] > 1 for ngram in doc_ngrams) for doc_ngrams in ngrams]
