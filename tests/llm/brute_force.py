"""Brute-force reference implementations of the text operators, used as test oracles."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(windows(words, min(5, len(words)))) if words else set()


def find_near_duplicates(docs):
    """Compare all pairs and return (shingle count, component ID, kept flag) by document ID."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    components = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= 75 * len(sets[left] | sets[right]):
            low, high = sorted([components[left], components[right]])
            components = {
                key: low if root == high else root for key, root in components.items()
            }
    return {
        key: (len(sets[key]), root, root == key) for key, root in components.items()
    }


def rule_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 5))
    starts = [i for i, ngram in enumerate(windows(words, 5)) if ngram_counts[ngram] > 1]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(5)}),
    )


def remove_repeats(docs, ngram_size):
    """Remove n-grams seen in earlier documents; return (word count, words removed, text) by ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        words = split_words(text)
        ngrams = windows(words, ngram_size)
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        removed = {start + offset for start in starts for offset in range(ngram_size)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id] = (len(words), len(removed), deduped_text)
        seen.update(ngrams)
    return results


def tiles(pattern, text, min_length):
    """Return greedy string tiles of at least `min_length`, longest first and earliest on ties."""
    pattern = list(pattern)
    text = list(text)
    matches = []
    while True:
        best = (0, 0, min_length - 1)
        for i in range(len(pattern)):
            for j in range(len(text)):
                length = 0
                for pattern_token, text_token in zip(pattern[i:], text[j:]):
                    if pattern_token is None or pattern_token != text_token:
                        break
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_length:
            return matches
        pattern[i : i + length] = text[j : j + length] = [None] * length
        matches.append(best)


def common_subsequence_length(left, right):
    row = [0] * (len(right) + 1)
    for x in left:
        prev_row, row = row, [0]
        for j, y in enumerate(right):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[-1]))
    return row[-1]


def _extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card(text):
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _bigrams(text):
    text = text.lower().replace("licence", "license").replace("https", "http")
    return windows(re.findall(r"[^\W_]+", text), 2)


def _dice(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def _matching_segments(bigrams, template, template_set, min_dice):
    spans = []
    for i in (
        (i for i, bg in enumerate(bigrams) if bg in template_set)
        if len(template_set) >= 20
        else ()
    ):
        if spans and i - spans[-1][1] <= 8:
            spans[-1][1] = i + 1
        else:
            spans.append([i, i + 1])
    max_length = math.ceil(len(template) * (2 / min_dice - 1))
    for start in (i for i, bg in enumerate(bigrams) if bg == template[0]):
        lookahead = enumerate(bigrams[start : start + max_length], 1)
        if sizes := [size for size, bg in lookahead if bg == template[-1]]:
            spans.append(
                [start, start + min(sizes, key=lambda size: abs(size - len(template)))]
            )
    segments = (set(bigrams[start:end]) for start, end in spans)
    return [segment for segment in segments if _dice(segment, template_set) >= min_dice]


def match_licenses(texts, templates, min_dice=0.8):
    """Yield (best license, its Dice score, all licenses) per text, checking every template."""
    templates = [
        (name, _bigrams(body), set(_bigrams(body))) for name, body in templates
    ]
    for text in texts:
        separators = (r"\n(?:[^\w\n]|_)*\n", r"\n", r"[.!?]\s++(?!\d)|\n")
        passages = {text, *(part for sep in separators for part in re.split(sep, text))}
        passages, bigrams = [set(_bigrams(passage)) for passage in passages], _bigrams(
            text
        )
        for _, template, template_set in templates:
            passages += _matching_segments(bigrams, template, template_set, min_dice)
        candidates = [
            min(
                (-_dice(passage, grams), name, passage & grams)
                for name, _, grams in templates
            )
            for passage in passages
        ]
        matches = [match for match in candidates if -match[0] >= min_dice]
        ranked = sorted(
            (-len(overlap), neg_dice, name)
            for neg_dice, name, overlap in matches
            if neg_dice == -1 or not any(overlap < other for *_, other in matches)
        )
        best = (ranked[0][2], -ranked[0][1]) if ranked else (None, None)
        yield *best, sorted({name for *_, name in ranked})
