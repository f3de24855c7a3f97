"""Counts against a plain count, and languages of texts that no profile has seen."""

from __future__ import annotations

import random
from collections import Counter

from plantpulse.llm.language_profiles import LanguageModel, gram_counts, identify_languages, language_profiles

# Common words of four languages; the texts made of them are invented for the test.
WORDS = {"en": "the and of to with from which their these would about people through water house",
         "de": "der und nicht mit auf eine sich werden durch zwischen straße für über menschen wasser haus",
         "fr": "le les des est dans une pour avec être qui sur plus cette eau maison français où",
         "el": "και του της στο με για από δεν είναι νερό σπίτι άνθρωποι"}
SCHEMA = "doc_id string, text string, lang string, score string"


def _texts(seed, words_in_text):
    rng = random.Random(seed)
    return [(f"{lang}{i}", ", ".join(rng.choices(words.split(), k=words_in_text)), lang, "")
            for i in range(40) for lang, words in WORDS.items()]


def test_counts_equal_a_plain_count():
    text = "été a aa été ab 𐐀b"
    want = Counter()
    for word in text.split():
        want.update(word)
        padded = f" {word} "
        want.update(padded[i:i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
    grams, counts = gram_counts(text)

    def number(gram):
        value = 0
        for letter in gram:
            value = value << 21 | ord(letter)
        return value

    assert dict(zip(grams.tolist(), counts.tolist())) == {number(g): n for g, n in want.items()}


def test_unseen_texts_get_their_language(spark):
    learned = [*_texts(1, 30), (None, None, "en", ""), ("x", "no language", None, ""), ("y", "123", "zz", "")]
    model = LanguageModel(language_profiles(spark.createDataFrame(learned, SCHEMA)))
    assert model.languages == sorted(WORDS)
    unseen = [(i, text.upper() if n % 3 else text, None, "") for n, (i, text, _, _) in enumerate(_texts(2, 5))]
    odd = [(None, None, "en", ""), ("e", "", "en", ""), ("n", " 12 ... 7", "en", ""), (None, "und der " * 90_000, "en", "")]
    got = identify_languages(spark.createDataFrame(unseen + odd, SCHEMA), model).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == len(unseen) + len(odd)
    right = sum(r.lang_pred == r.doc_id[:2] for r in got[:len(unseen)])
    assert right >= 0.97 * len(unseen)
    assert [r.lang_pred for r in got[len(unseen):]] == ["und", "und", "und", "de"]


def test_nothing_learned_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = LanguageModel(language_profiles(empty))
    assert identify_languages(empty, model).collect() == []
    text = spark.createDataFrame([(1, "any text")], "doc_id int, text string")
    assert identify_languages(text, model).first()[1:] == ("und", 0.0)
