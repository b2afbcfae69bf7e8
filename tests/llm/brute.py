"""Plain restatements of what the corpus jobs compute, over lists of (doc_id, text)."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def kept_lines(docs, min_docs=10):
    key = lambda line: line.strip(SPACES).translate(LOWER)
    split = [(text or "").split("\n") for _, text in docs]
    seen = Counter(k for lines in split for k in {key(line) for line in lines} if k)
    kept = [[line for line in lines if not key(line) or seen[key(line)] < min_docs] for lines in split]
    return [(doc_id, len(lines), len(lines) - len(stay), sha("\n".join(stay))) for (doc_id, _), lines, stay in zip(docs, split, kept)]


def text_counts(doc_id, text):
    ws = words(text)
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    windows = defaultdict(list)
    for i in range(len(ws) - 7):
        windows[tuple(ws[i : i + 8])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    failed = len(ws) < 20 or 100 * len(repeated) > 30 * len(ws)
    symbols = sum((text or "").count(s) for s in "#*$%&|<>")
    return doc_id, len(ws), sum(map(len, ws)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def secrets(doc_id, text):
    text = text or ""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {
        "assign": [m.span() for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12],
        "access": [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted((span, n, kind) for n, (kind, spans) in enumerate(found.items()) for span in spans)
    spans.sort(key=lambda s: (s[0][0], s[1]))
    return doc_id, *map(len, found.values()), sha(",".join(f"{kind}:{a}:{b}" for (a, b), _, kind in spans))


def copies(docs):
    normal = [(doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in docs]
    groups = defaultdict(list)
    for doc_id, text in normal:
        groups[text].append(doc_id)
    return [(doc_id, min(groups[text]), len(groups[text]), doc_id == min(groups[text]), sha(text)) for doc_id, text in normal]


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded(docs):
    library = tokenizer()
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in docs]
    return [(d, len(i), sha(" ".join(map(str, i))), sha(library.decode(i, skip_special_tokens=False))) for (d, _), i in zip(docs, ids)]


def shards(docs):
    library, start, rows = tokenizer(), 0, []
    for doc_id, text in sorted(docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        rows.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return rows


def near_components(docs, percent=75):
    """Smallest document reachable by links between sets of five-word shingles, by comparing all."""
    sets = []
    for doc_id, text in docs:
        ws = words((text or "").translate(LOWER))
        sets.append((doc_id, {tuple(ws[i : i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()))
    by_shingle = defaultdict(list)
    for n, (_, own) in enumerate(sets):
        for shingle in own:
            by_shingle[shingle].append(n)
    label = list(range(len(sets)))

    def root(n):
        while label[n] != n:
            label[n] = label[label[n]]
            n = label[n]
        return n

    for n, (_, own) in enumerate(sets):
        shared = Counter(m for shingle in own for m in by_shingle[shingle] if m < n)
        for m, both in shared.items():
            if 100 * both >= percent * (len(own) + len(sets[m][1]) - both):
                label[root(n)] = root(m)
    smallest = {}
    for n, (doc_id, _) in enumerate(sets):
        smallest[root(n)] = min(doc_id, smallest.get(root(n), doc_id))
    return [(doc_id, len(own), smallest[root(n)]) for n, (doc_id, own) in enumerate(sets)]


def base_scores(docs, buckets=10):
    """Word counts learnt from nine tenths of the texts, and the scores they give to all texts."""
    import math

    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % buckets == 0 for doc_id, _ in docs}
    tokens = [(doc_id, [*words((text or "").translate(LOWER)), None]) for doc_id, text in docs]
    counts = Counter(t for doc_id, own in tokens if not held_out[doc_id] for t in own)
    total = sum(counts.values())
    chance = lambda t: math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    return [(d, held_out[d], len(own), sum(counts[t] > 0 for t in own), total, sum(map(chance, own))) for d, own in tokens]


def value_text(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def hash_tree(leaves, arity=16):
    """All levels of a tree, each a list of digests."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + arity])) for i in range(0, len(below), arity)])
    return levels


def manifest(rows, now):
    """Leaf, subroot, root, proof digest and folded root of each row (doc_id, source, ...); ``now`` has its present row."""
    by_source = defaultdict(list)
    for row in sorted(rows):
        by_source[row[1]].append(row)
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    leaf = lambda row: sha("".join(map(value_text, row)))
    trees = [hash_tree([leaf(row) for row in by_source[name]]) for name in names]
    top = hash_tree([tree[-1][0] for tree in trees])
    found = []
    for nth, (name, tree) in enumerate(zip(names, trees)):
        for i, row in enumerate(by_source[name]):
            folded, proof = leaf(now[row[0]]), ""
            for levels, index in ((tree, i), (top, nth)):
                for level in levels[:-1]:
                    run = level[index - index % 16 : index - index % 16 + 16]
                    left, right = "".join(run[: index % 16]), "".join(run[index % 16 + 1 :])
                    folded, proof, index = sha(left + folded + right), proof + left + right, index // 16
            found.append((row[0], leaf(row), tree[-1][0], top[-1][0], sha(proof), folded, folded == top[-1][0]))
    return found


def periodic_runs(ws, min_words=6, min_periods=4):
    """All (start, length, period), by trying every period at every place."""
    found = []
    for period in range(1, len(ws) // min_periods + 1):
        start = 0
        while start + period < len(ws):
            end = start
            while end + period < len(ws) and ws[end] == ws[end + period]:
                end += 1
            length = end - start + period
            # A multiple of a smaller period is no period of its own.
            inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if end > start and length >= max(min_words, min_periods * period) and not inside:
                found.append((start, length, period))
            start = end if end > start else start + 1
    return sorted(found)


def without_repetitions(ws, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(ws) if i not in gone)


def chats(turns):
    """Digests of the turns and of the assistant's texts of each conversation of (conv_id, turn, role, text)."""
    by_chat = defaultdict(list)
    for conv_id, turn, role, text in sorted(turns, key=str):
        by_chat[conv_id].append((turn, role or "", text or ""))
    found = []
    for conv_id, own in by_chat.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        learnt = "".join(text for _, role, text in own if role == "assistant")
        found.append((conv_id, len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)), len(learnt), sha(learnt)))
    return found
