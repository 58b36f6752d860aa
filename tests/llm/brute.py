"""Plain-Python statements of the corpus operators, and rows to try them on."""

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}

ODD_TEXTS = [None, "", " \t\n", "one", "a b c d", "a b c d e", "A B c D e", "x " * 400, "\x1cq\x85r " * 60, "É\x00é ß, ü!", "1 2 3 " * 30, "w" * 9000, "<|endoftext|> <s>"]


def some_texts(seed: int = 5, n: int = 120) -> list[str | None]:
    """Unrelated, copied, nearly copied and very repetitive texts, and odd ones."""
    rnd = random.Random(seed)
    vocabulary = [rnd.choice("abcdefgh") + str(rnd.randint(0, 300)) for _ in range(400)]
    bases = [[rnd.choice(vocabulary) for _ in range(rnd.randint(30, 130))] for _ in range(4)]
    texts = list(ODD_TEXTS)
    for _ in range(n):
        words = list(rnd.choice(bases)) if rnd.random() < 0.7 else [rnd.choice(vocabulary) for _ in range(rnd.randint(0, 90))]
        for _ in range(rnd.choice([0, 0, 1, 2, 5]) if words else 0):
            words[rnd.randrange(len(words))] = f"Z{rnd.randint(0, 10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(rnd.choice("ab") for _ in range(rnd.randint(0, 40))) for _ in range(n // 3)]
    return texts


def documents(spark, texts):
    """Texts as documents, with more columns than an operator needs, named as operators name their own."""
    rows = [(i, t, "x", i, "y", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, start bigint, class string, score double").repartition(5)


def similar(texts: list[str | None], percent: int = 75) -> dict[int, tuple]:
    """n_shingles, component and number of linked other sets of each text."""
    sets: dict[frozenset, list[int]] = {}
    for i, t in enumerate(texts):
        w = SPACED.findall((t or "").translate(LOWER))
        sets.setdefault(frozenset(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) if w else frozenset(), []).append(i)
    classes = [s for s in sets if s]
    near = {a: [b for b in classes if a is not b and 100 * len(a & b) >= percent * len(a | b)] for a in classes}
    out = {i: (0, i, 0) for i in sets.get(frozenset(), [])}
    for a in classes:
        seen, todo = {a}, [a]
        while todo:
            more = [b for b in near[todo.pop()] if b not in seen]
            seen.update(more)
            todo += more
        first = min(min(sets[b]) for b in seen)
        out |= {i: (len(a), first, len(near[a])) for i in sets[a]}
    return out


def without_repeats(texts: list[str | None], size: int = 20) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, t in enumerate(texts):
        words = SPACED.findall(t or "")
        gone = set()
        for p in range(len(words) - size + 1):
            window = tuple(words[p:p + size])
            gone |= set(range(p, p + size)) if window in seen else set()
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def passages(texts, items, size: int = 10) -> dict[int, tuple]:
    windows: dict[tuple, set] = {}
    for item, t in items:
        w = ALNUM.findall((t or "").translate(LOWER))
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    out = {}
    for i, t in enumerate(texts):
        words, hit, found = ALNUM.findall((t or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for p in range(len(words) - n + 1):
                if at := windows.get(tuple(words[p:p + n])):
                    hit |= set(range(p, p + n))
                    found |= at
        out[i] = (len(words), len(hit), sorted(found))
    return out


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_lines(lines: list[str], percent: int = 75) -> dict[int, int]:
    """The first line of its group for every other line."""
    words, group = [line.split() for line in lines], list(range(len(lines)))
    for i, a in enumerate(words):
        for j, b in enumerate(words[:i]):
            longer = max(len(a), len(b))
            if group[i] != group[j] and abs(len(a) - len(b)) * 4 <= longer and edits(a, b) * 100 <= longer * (100 - percent):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: g for i, g in enumerate(group) if i != g}
