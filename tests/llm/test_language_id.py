"""Tests that each signal identifies the language when the others are absent. All pages and languages are synthetic."""

from itertools import product

import pytest

from linkledger.llm.language_id import identify_languages
from linkledger.llm.language_text import MAX_MODEL_CELLS, train_text_model
from tests.llm.corpus import documents, collect_sorted, generate_prose

SYLLABLES = {
    "de": ["sch", "ein", "ung", "ber", "ü", "en", "te"],
    "en": ["th", "ing", "ed", "wh", "ly", "en", "te"],
    "fr": ["eau", "que", "é", "oi", "ment", "en", "te"],
}


def make_page(language=None, declared_language=None, words=20, seed=99):
    html_tag = f'<html lang="{declared_language}">' if declared_language else "<html>"
    content = generate_prose(seed, words, SYLLABLES[language]) if language else ""
    return f"{html_tag}<script>{generate_prose(1, 99, SYLLABLES['en'])}</script><p>{content}"


def pages(spark, rows):
    rows_with_ids = [
        (page_id, *row, "clash", "clash") for page_id, row in enumerate(rows)
    ]
    schema = "page_id LONG, url STRING, html STRING, lang STRING, host STRING"
    return spark.createDataFrame(rows_with_ids, schema).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [generate_prose(1, 99), None], lang=None).union(
        documents(spark, [None, "7"], lang="zu")
    )
    for code, syllables in SYLLABLES.items():
        docs = docs.union(
            documents(
                spark, [generate_prose(1, 2000, syllables)], lang=f"{code.upper()}-x"
            )
        )
    return train_text_model(docs)


def test_combines_text_declaration_and_url_signals(spark, model):
    cases = {
        ("http://a.com/", make_page("de", "en")): "de",
        ("http://b.com/", make_page(None, "fr-CA")): "fr",
        ("http://c.com/", '<meta content="de" http-equiv="Content-Language">'): "de",
        ("http://new.fr/", make_page()): "fr",
        ("http://me@WWW.german.com:80/", make_page(None, "xx")): "de",
        ("http://new.french.com/", None): "fr",
        (None, None): "en",
        ("nonsense", make_page("fr", words=200_000) + "<!--" * 50_000): "fr",
    }
    background = [
        (f"http://site{i}.com/", make_page("en", "en", 6, i)) for i in range(20)
    ]
    background += [
        ("http://www.german.com/", make_page("de", words=6, seed=i)) for i in range(10)
    ]
    background += [
        (f"http://n{i}.french.com/", make_page("fr", words=6, seed=i))
        for i in range(10)
    ]
    rows = collect_sorted(
        identify_languages(pages(spark, [*cases, *background, background[-1]]), model),
        "page_id",
    )
    assert model.languages == list(SYLLABLES)
    assert [row.lang for row in rows] == [
        *cases.values(),
        *["en"] * 20,
        *["de"] * 10,
        *["fr"] * 11,
    ]
    assert [row.text_lang for row in rows[:3]] == ["de", None, None]
    assert (
        all(1 / 3 < row.confidence <= 1 for row in rows)
        and rows[-1][1:] == rows[-2][1:]
    )


def test_ignores_text_in_ads_and_consent_notices(spark, model):
    cases = {
        '<div class="ad">{}</div>': "de",
        "<SECTION data-x=1 ID=cookie-banner>{}</section >": "de",
        "<aside>{}</aside>": "de",
        '<div class="address">{}</div>': "fr",
        '<div class="story no-ads">{}</div>': "fr",
    }
    french_text = generate_prose(1, 200, SYLLABLES["fr"])
    df = pages(
        spark,
        [(None, template.format(french_text) + make_page("de")) for template in cases],
    )
    assert [
        row.text_lang
        for row in collect_sorted(identify_languages(df, model), "page_id")
    ] == list(cases.values())


def test_tie_resolves_to_first_language_code(spark, model):
    (row,) = identify_languages(pages(spark, [("http://a.com/", "")]), model).collect()
    assert (row.lang, row.confidence) == ("de", pytest.approx(1 / 3))


def test_declaration_shared_by_all_languages_has_low_confidence(spark, model):
    def get_confidence(background):
        df = pages(
            spark,
            [
                (None, make_page(None, "en")),
                *((None, html) for html in background * 30),
            ],
        )
        return collect_sorted(identify_languages(df, model), "page_id")[0].confidence

    assert get_confidence([make_page(code, code) for code in SYLLABLES]) > 0.95
    assert get_confidence([make_page(code, "en") for code in SYLLABLES]) < 0.45


def test_model_supports_hundreds_of_languages_within_size_limit(spark):
    codes = ["".join(letters) for letters in product("abcdefghijklmnopq", repeat=2)]
    texts = [
        generate_prose(1, 30, [chr(0x4E00 + 3 * i + offset) for offset in range(3)])
        for i in range(len(codes))
    ]
    trained = train_text_model(
        spark.createDataFrame(zip(codes, texts), "lang STRING, text STRING").coalesce(2)
    )
    assert (
        len(trained.languages) == 289
        and trained.log_probabilities.size <= MAX_MODEL_CELLS
    )
    rows = collect_sorted(
        identify_languages(
            pages(spark, [("http://a.com/", text) for text in texts]), trained
        ),
        "page_id",
    )
    assert [row.lang for row in rows] == codes


def test_empty_tables(spark, model):
    untrained = train_text_model(documents(spark, [], lang=None))
    assert identify_languages(
        pages(spark, [("http://a.de", "Hallo")]), untrained
    ).first()[-2:] == (None, None)
    assert identify_languages(pages(spark, []), model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    trained = train_text_model(docs.filter("doc_id % 2 = 0"))
    held_out = (
        docs.filter("doc_id % 2 = 1")
        .select("lang", trained.evidence(docs.text).log_likelihoods)
        .collect()
    )
    assert sum(
        trained.languages[scores.index(max(scores))] == lang
        for lang, scores in held_out
    ) > 0.97 * len(held_out)
