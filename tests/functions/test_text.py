import random
import re
import unicodedata
from functools import partial

from curul.functions.text import contains_any, list_slugs, person_slug, slugify
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def reference_slug(text: str) -> str:
    base_chars = "".join(
        unicodedata.normalize("NFD", char)[0] if "\xc0" <= char <= "ſ" else char
        for char in text
    )
    normalised = re.sub("[̀-ͯ'\"]", "", base_chars)
    for ligatures, replacement in (("ßẞ", "ss"), ("æÆ", "ae"), ("œŒ", "oe")):
        normalised = re.sub(f"[{ligatures}]", replacement, normalised)
    return (
        re.sub("[^A-Za-z0-9_-]+", "-", normalised).lower().rstrip("-").removeprefix("-")
    )


def test_slugify_normalises_titles(apply):
    expected = {
        "Río - Añil": "rio---anil",
        " Ley (de) Aguas ": "ley-de-aguas",
        "--x--": "-x",
        'O\'Higgins  "Q"': "ohiggins-q",
        "Straße Æon Œuf": "strasse-aeon-oeuf",
        "Łuz_K9": "uz_-9",
        "x-\n": "x",
        " ": "",
        None: None,
    }
    assert apply(slugify, expected) == expected


def test_slugify_matches_reference_on_random_texts(apply):
    rng = random.Random(1)
    chars = [
        *map(chr, range(0x250)),
        *map(chr, range(0x2FE, 0x372)),
        "ẞ",
        "😀",
        *"- '" * 60,
    ]
    texts = {
        *chars,
        *("".join(rng.choices(chars, k=rng.randrange(9))) for _ in range(3000)),
    }
    assert apply(slugify, texts) == {text: reference_slug(text) for text in texts}


def test_person_slug_normalises_name_variants(apply):
    name = "Zúlber Drañá, Ixa"
    variants = [
        name,
        name.upper(),
        unicodedata.normalize("NFD", name),
        f"  {name} ",
        f"{name}, Dra.",
    ]
    assert set(apply(person_slug, variants).values()) == {"ixa-zulber-drana"}


def test_person_slug_treats_missing_name_parts_as_empty(apply):
    expected = {
        "Zúlber Ixa": "zulber-ixa",
        ", Ixa": "ixa",
        "Zúlber,,Ixa": "zulber",
        ",": "",
        "": "",
        None: "",
    }
    assert apply(person_slug, expected) == expected


def test_list_slugs_removes_duplicates(apply):
    expected = {"Agua;AGUA; Sal;": ["agua", "sal"], ";": [], None: None}
    assert apply(list_slugs, expected) == expected


def test_contains_any_is_case_sensitive_and_never_null(apply):
    expected = {"EN RETIRO": True, "retiro": False, None: False}
    assert apply(partial(contains_any, fragments=["RETIRO", "%"]), expected) == expected
