"""Document operators on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from serieslake.llm import lm_scoring
from serieslake.llm.components import connected_components
from serieslake.llm.line_dedup import remove_shared_lines
from serieslake.llm.lm_scoring import score_documents
from serieslake.llm.simhash import fingerprint, near_duplicates
from serieslake.llm.toxicity import PRIOR, Symbols, clause_evidence, evidence, score_toxicity


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n)]


def test_components(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 200)]
    edges = chain + star + [(500, 500), (7, 3), (3, 7)]
    rng.shuffle(edges)
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 300)}


def test_fingerprint_by_definition():
    for text in ["", " \t", "One", "One two", "ONE two three Four É", "a b c a b c a b c", None]:
        own = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in (text or "").encode()).split()
        hashes = [xxh64_intdigest(b" ".join(own[i : i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
        assert fingerprint(text) % (1 << 64) == wanted


def test_near_duplicates(spark):
    rng = random.Random(4)
    long = words(rng, 3000)
    texts = [None, "", "  ", *(" ".join(words(rng, 30)) for _ in range(40))]
    texts += [" ".join(long[:i] + ["changed"] + long[i:]) for i in range(0, 3000, 100)] + texts[5:9] * 5
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = {row.doc_id: row for row in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()}
    prints = [fingerprint(text) for text in texts]
    component = list(range(len(texts)))
    while True:
        low = [min(component[j] for j, other in enumerate(prints) if ((own ^ other) % (1 << 64)).bit_count() <= 2) for own in prints]
        if low == component:
            break
        component = low
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].fingerprint for i in range(len(texts))] == prints
    with pytest.raises(ValueError, match="even"):
        near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string"), max_bits=3)


def test_shared_lines(spark):
    rows = [(i, f"own line {i}\n shared by all \n\nfew {i % 7}\nfew {i % 7}", f"s{i % 12}", i) for i in range(84)]
    rows += [(100, None, "s1", 0), (101, "", None, 0), (102, "shared by all", None, 0), (103, "only here\nshared by all", "s1", 0)]
    rows += [(200 + i, "nine sites", f"s{i % 9}", 0) for i in range(90)] + [(300 + i, "ten sites", f"s{i % 10}", 0) for i in range(90)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, drop long")
    out = remove_shared_lines(df)
    found = {row.doc_id: row.text for row in out.collect()}
    assert out.columns == df.columns and len(found) == len(rows)
    assert found[0] == "own line 0\n shared by all \n\nfew 0"
    assert found[8] == "own line 8\n"
    assert (found[100], found[101], found[102], found[103]) == (None, "", "", "only here")
    assert all(found[200 + i] == "nine sites" for i in range(90))
    assert [found[300 + i] for i in range(90)] == ["ten sites"] + [""] * 89
    assert remove_shared_lines(df.limit(0)).count() == 0


def test_language_model_scores(spark):
    rng = random.Random(6)
    good, bad = "the cat sat on a mat".split(), "buy now click here free offer".split()
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=60)), 0.0) for i in range(200)] + [(200, None, 0.0), (201, "word", 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    scores = {row.doc_id: row.score for row in score_documents(df, target).collect()}
    assert min(scores[i] for i in range(101, 200, 2)) > max(scores[i] for i in range(0, 200, 2))
    assert scores[200] == scores[201] == 0
    assert {row.score for row in score_documents(df, target.limit(0)).collect()} == {0.0}
    assert score_documents(df.limit(0), target).count() == 0


def test_language_models_know_rare_words(spark):
    """Texts that differ only in words far down the list of frequencies."""
    rng = random.Random(7)
    common = [f"common{i}" for i in range(2500)]
    topics = [[f"{name}{i}" for i in range(40)] for name in ("river", "engine")]
    rows = [(i, " ".join(word for _ in range(30) for word in (rng.choice(common), rng.choice(topics[i % 2])))) for i in range(200)]
    rows += [(1000 + i, " ".join(common * 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {row.doc_id: row.score for row in score_documents(df, df.where("doc_id < 100 and doc_id % 2 = 1")).collect()}
    assert min(scores[i] for i in range(101, 200, 2)) > max(scores[i] for i in range(0, 200, 2))


def test_language_model_scores_by_definition(spark, monkeypatch):
    """The same with many groups and frequent words as from plain counts."""
    monkeypatch.setattr(lm_scoring, "GROUP_WORDS", 500)
    monkeypatch.setattr(lm_scoring, "FREQUENT", 60)
    rng = random.Random(9)
    texts = {i: [rng.choice("the of And a".split()) if rng.random() < 0.4 else word for word in words(rng, rng.randint(0, 40))] for i in range(150)}
    pairs, single, of = (Counter(), Counter()), (Counter(), Counter()), {}
    for i, text in texts.items():
        own = ["", *(word.lower() for word in text), ""]
        of[i] = list(zip(own, own[1:])) if len(text) > 1 else []
        for model in (0, 1) if i % 3 == 0 else (0,):
            pairs[model].update(of[i])
            single[model].update(right for _, right in of[i])
    size, share = single[1].total(), single[1].total() / single[0].total()

    targets = sum(i % 3 == 0 for i in texts)

    def loss(model: int, i: int, left: str, right: str) -> float:
        """Loss of a pair of text i in a model of all other texts."""
        inside = model == 0 or i % 3 == 0
        own, own_words = Counter(of[i] * inside), Counter([right for _, right in of[i]] * inside)
        scale = share if model == 0 else targets / (targets - 1) if inside else 1
        prior = ((single[model][right] - own_words[right]) * scale + 1) / (size + len(single[0]))
        return -math.log(((pairs[model][left, right] - own[left, right]) * scale + 50 * prior) / ((single[model][left] - own_words[left]) * scale + 50))

    df = spark.createDataFrame([(i, "  ".join(text) + "\n") for i, text in texts.items()], "doc_id long, text string")
    found = {row.doc_id: row for row in score_documents(df, df.where("doc_id % 3 = 0")).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        wanted = sum(loss(0, i, *pair) - loss(1, i, *pair) for pair in of[i]) / (len(text) + 1)
        assert found[i].n_words == len(text) and found[i].score == pytest.approx(wanted, abs=1e-9)


def test_labelled_texts_score_like_others_of_their_kind(spark):
    """All texts come from one distribution, so it must not show which of them are targets."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 3) for i in range(3000)]
    rows = [(i, " ".join(rng.choices(vocabulary, weights, k=120)), 0) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, target_id int")
    scores = {row.doc_id: row.score for row in score_documents(df, df.where("doc_id % 2 = 0")).collect()}
    above = sum(scores[i] > scores[j] for i in range(0, 600, 2) for j in range(1, 600, 2)) / 300**2
    assert 0.42 < above < 0.58


def test_clause_grammar():
    assert clause_evidence("..2") > clause_evidence(".-2") == 0
    assert clause_evidence("@.2") > clause_evidence("..2") > clause_evidence(":.2") > 0
    assert clause_evidence(">!@") > clause_evidence(".!.") == 0


@pytest.mark.parametrize(("text", "toxic"), [
    ("We will beat the eggs and serve them warm.", False),
    ("You should burn these calories daily.", False),
    ("Nobody will hurt the plants that you water.", False),
    ("They said he will not hurt you.", False),
    ("I will kill you.", True),
    ("Tomorrow we'll really hurt your people!", True),
    ("You idiot, go home.", True),
])
def test_threats_are_close_together(text, toxic):
    """Made-up sentences; nothing is learned from labels."""
    assert (PRIOR + evidence(text, Symbols({})) >= 0) == toxic


def test_toxicity_learns_insults_and_reads_clauses(spark):
    rng = random.Random(8)
    insults = ["grumblo", "snarfit", "blorpen"]  # invented words
    rows, labels = [], []
    for i in range(400):
        text = words(rng, 40)
        if i % 5 == 0:
            text[rng.randrange(40)], text[rng.randrange(40)] = rng.choices(insults, k=2)
        rows.append((i, " ".join(text), 0.0))
        labels.append((i, int(i % 5 == 0)))
    rows += [(400, None, 0.0), (401, "", 0.0), (402, "You are an idiot.", 0.0), (403, "He is not an idiot.", 0.0), (404, "I will kill you.", 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, evidence double")
    known = spark.createDataFrame([row for row in labels if row[0] < 300], "doc_id long, toxic int")
    scores = {row.doc_id: row.toxicity for row in score_toxicity(df, known).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels)
    assert scores[402] >= 0.5 and scores[404] >= 0.5
    assert max(scores[400], scores[401], scores[403]) < 0.5
    assert score_toxicity(df, known.limit(0)).where("toxicity >= 0.5").count() == 2
    assert score_toxicity(df.limit(0), known).count() == 0
