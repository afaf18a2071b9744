"""Toxicity, secrets, page extraction and chat formatting on made-up rows."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pytest
from llm.rows import ODD_TEXTS, documents, prose

from tallyworks.llm import chat, html_extract, secrets, toxicity
from tallyworks.llm.queries import conversation_digests

# --- toxicity ---------------------------------------------------------------------


def labelled_texts(seed, n):
    """Nonsense; a third of the texts hold one or two of a few made-up insults, in varying forms."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = prose(seed * 10_000 + i, pick.randrange(20, 120)).split()
        toxic = int(i % 3 == 0)
        for _ in range(2 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["grumblo", "snarkert"]) + pick.choice(["", "s", "ing"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    columns = "row_id long, text string, toxic int"
    model = toxicity.train_toxicity(spark.createDataFrame(labelled_texts(1, 600) + [(9999, None, 0), (9998, "x", None)], columns))
    assert 0 < len(model.weights) < 2000
    scored = spark.createDataFrame(labelled_texts(2, 200), columns).select("toxic", toxicity.toxicity_score("text", model).alias("s")).collect()
    assert sum((r.s >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)


def test_scores_without_words_or_labels(spark):
    columns = "row_id long, text string, toxic int"
    untrained = toxicity.train_toxicity(spark.createDataFrame([], columns))
    one_label = toxicity.train_toxicity(spark.createDataFrame([(1, "a b", 0), (2, "c", 0)], columns))
    for model in (untrained, one_label):
        scores = [r[0] for r in documents(spark, ODD_TEXTS).select(toxicity.toxicity_score("text", model)).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s < 0.5 for s in scores)


# --- secrets: every credential below is made up for the test ----------------------------------


def kinds(text):
    return [(kind, text[start:end]) for start, end, kind in secrets.secret_spans(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("password=abcdef", [("assign", "password=abcdef")]),
        ("password=abcde", []),
        ('API_KEY" : "x1y2z3', [("assign", 'API_KEY" : "x1y2z3')]),
        ("secret:token:abcdefgh", []),  # the short first match uses up the second name
        ("AKIA" + "A1" * 8, [("access", "AKIA" + "A1" * 8)]),
        ("AKIA" + "A1" * 7 + "B", []),
        ("x" + "0a" * 12 + "g", [("hex", "0a" * 12)]),
        ("0a" * 11 + "0A", []),
        ("paſsword=abcdefgh", []),
    ],
)
def test_fixed_patterns(text, expected):
    assert kinds(text) == expected


def test_literals_reach_sensitive_names():
    assert kinds('db_pwd := "gT7#kq9!Lm2x"') == [("literal", "gT7#kq9!Lm2x")]
    assert kinds('value = "gT7#kq9!Lm2x"\nclientCredential = value') == [("literal", "gT7#kq9!Lm2x")]
    assert kinds('a = "gT7#kq"\npwd = a + "9!Lm2x"') == [("literal", "gT7#kq"), ("literal", "9!Lm2x")]
    assert kinds('pwd = "changeme1234"') == []
    assert kinds('colour = "gT7#kq9!Lm2x"') == []
    assert kinds("pwd == gT7#kq9!Lm2x") == []


@pytest.mark.parametrize("password", ["gT7$kq9%Lm2x", "<gT7kq9!Lm2x", "gT7{kq9}Lm2x", "$gT7kq9!Lm2x%"])
def test_passwords_may_hold_placeholder_characters(password):
    assert kinds(f'db_pwd = "{password}"') == kinds(f"db_pwd: '{password}'") == [("literal", password)]
    assert kinds('password = "gT7$kq9%Lm2x"') == [("literal", "gT7$kq9%Lm2x")]


@pytest.mark.parametrize("value", ["${DB_PWD_2024}", "%DB_PWD_2024%", "<db-pwd-2024>", "{{db_pwd_2024}}", "{{ db_pwd_2024 }}", "$DB_PWD_2024", "${USER_1}:${PWD_1}"])
def test_values_to_be_filled_in_are_no_secrets(value):
    assert kinds(f'db_pwd = "{value}"') == []
    assert kinds("db_pwd = $this->pwd2024\nkey: Array<Int32>") == []


@pytest.mark.parametrize("code", ["auth = oauth2Client.newSession(7)", "primaryKey = user_id_2024", "key: sha256Digest", "auth_key = config.items4[3]", "token2 = Auth::nextToken2024"])
def test_names_and_calls_are_no_secrets(code):
    assert kinds(code) == []
    assert kinds(f"{code}\ndb_pwd: gT7kq9Lm2x") == [("literal", "gT7kq9Lm2x")]


def test_large_settings_files(spark):
    lines = [f"password{i} = 'k{i}Qz7#x{i}'\npassword=abc{i:07d}" for i in range(40_000)]
    assert Counter(kind for _, _, kind in secrets.secret_spans("\n".join(lines))) == {"literal": 40_000, "assign": 40_000}
    mixed = "secret='gT7/kq9+Lm2x==' pwd='gT7#kq9!Lm2x' api_key='abcdef'"
    assert kinds(mixed) == [("assign", "secret='gT7/kq9+Lm2x=="), ("literal", "gT7#kq9!Lm2x"), ("assign", "api_key='abcdef")]


def test_values_built_line_by_line_keep_all_parts():
    parts = [f"q{i}Z" for i in range(3000)]
    lines = 'buf = ""\n' + "".join(f'buf = buf + "{part}"\n' for part in parts)
    assert kinds(lines + "pwd = buf") == [("literal", part) for part in parts]
    assert len(kinds('buf = "gT7#kq9!Lm2x"\n' + "buf = buf + buf\n" * 3000 + "pwd = buf")) == 1
    assert kinds('a = "gT7#kq9!chan"\npwd = a + "geLm2x"') == []


def test_secrets_of_odd_texts(spark):
    found = documents(spark, ODD_TEXTS).select(secrets.find_secrets("text").alias("s")).collect()
    assert [r.s for r in found] == [[]] * len(ODD_TEXTS)


# --- pages ------------------------------------------------------------------------


def page(i, body):
    return (i, f"https://news.example/{i}", f"<html><head><title>T</title></head><body><nav><a>Home</a></nav>{body}<footer>&copy; us</footer></body></html>")


def texts_of(spark, rows):
    found = html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r.page_id: r.text for r in found.collect()}


def test_marked_article(spark):
    body = (
        "<div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>One\n  <b>two</b>&nbsp;three<br>four<script>var a='<p>';</script>"
        "<p>Same on every page.<aside>See also</aside><!-- <p>no --><form>Mail</form></p><section class='comments'><article>First!</article></section></article>"
    )
    found = texts_of(spark, [page(i, body) for i in range(4)] + [(9, None, None), (10, "x", "")])
    assert found[0] == found[3] == "Title & more\n\nOne two three four\n\nSame on every page."
    assert found[9] == found[10] == ""


def test_unmarked_main_container_is_deduced(spark):
    rows = [
        page(i, f"<div id=top>Shop news</div><div class=wrap><div class=story><h2>Head {i}</h2><p>{prose(i, 60)}</p></div><div class=box>Tip</div></div>")
        for i in range(6)
    ]
    assert texts_of(spark, rows) == {i: f"Head {i}\n\n{prose(i, 60)}" for i in range(6)}


def test_text_after_closed_icons_and_in_formulas_stays(spark):
    body = "<article><svg class='icon' title='a>b'/><h1>Title</h1><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><math/><svg><text>no</text></svg><p>End</p></article>"
    assert texts_of(spark, [page(1, body)]) == {1: "Title\n\nSo x=2 holds.\n\nEnd"}


@pytest.mark.parametrize(
    "wrapped",
    [
        "<body class='post has-sidebar'><div class=box>Tip</div><div class=story>{}</div></body>",
        "<body><div class='content with-sidebar'>{}</div><div class=sidebar>Tip</div></body>",
        "<body><article class='category-social'>{}</article><div class=social>Tip</div></body>",
        "<body><form id=page><nav>Home</nav><div class=story>{}</div></form></body>",
        "<body><article><div class='entry-header'></div>{}<section class=comments><article>" + "First! " * 300 + "</article></section></article></body>",
    ],
)
def test_wrappers_named_after_furniture_keep_the_article(spark, wrapped):
    rows = [(i, f"https://news.example/{i}", "<html>" + wrapped.format(f"<h1>Head {i}</h1><p>{prose(i, 60)}</p>") + "</html>") for i in range(4)]
    assert texts_of(spark, rows) == {i: f"Head {i}\n\n{prose(i, 60)}" for i in range(4)}


@pytest.mark.parametrize("n", [5, 50])
def test_names_that_number_pages_do_not_hide_the_layout(spark, n):
    rows = [
        (i, f"https://news.example/{i}", f"<html><body class='postid-{i}'><div id=top>Shop news</div><div id='post-{i}' class=story><h2>Head {i}</h2><p>{prose(i, 60)}</p></div>"
         "<div class=box><div id=post-1>Tip</div></div></body></html>")
        for i in range(n)
    ]
    assert texts_of(spark, rows) == {i: f"Head {i}\n\n{prose(i, 60)}" for i in range(n)}


@pytest.mark.parametrize("mark", ["class=body", "itemprop=articleBody"])
def test_headline_and_lead_outside_the_body_stay(spark, mark):
    rows = [
        page(i, f"<div id=top>Shop news</div><div class=post><h1>Head {i}</h1><p>Lead {i}</p><div {mark}><p>{prose(i, 60)}</p><p>Bye</p></div><div class=box>Tip</div></div>")
        for i in range(6)
    ]
    assert texts_of(spark, rows) == {i: f"Head {i}\n\nLead {i}\n\n{prose(i, 60)}\n\nBye" for i in range(6)}


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<svg-icon name=x></svg-icon><h1>Head</h1><button-group>Pick</button-group><p>One", "Head\n\nPick\n\nOne"),
        ("<p>One <a title=don't>link</a></p><p>Two it's</p><p>Three", "One link\n\nTwo it's\n\nThree"),
        ("""<p>One <a href="x"">link</a> <img alt="5" screen"></p><p>Two "so" <b title = 'a>b'>said</b>""", 'One link\n\nTwo "so" said'),
        ("<script src=x' >var a = '<p>';</script><p>One<object-view>two</object-view>", "Onetwo"),
    ],
)
def test_custom_elements_and_stray_quotes_lose_no_text(spark, body, expected):
    assert texts_of(spark, [page(i, f"<article>{body}</p></article>") for i in range(3)]) == {i: expected for i in range(3)}


def test_deep_and_long_pages_take_memory_by_their_size():
    tracemalloc.start()
    deep = html_extract.read_page("<div class=a>" * 20_000 + "text" + "</section>" * 20_000, frozenset("a"))
    assert deep.blocks[-1].text == "text" and deep.places[deep.blocks[-1].node].depth == 20_000
    assert list(html_extract._main_text(deep, [deep.places[9].key], frozenset()))[-1] == "text"
    assert tracemalloc.get_traced_memory()[1] < 60_000_000
    tracemalloc.stop()


# --- chat: turns that spell control strings are made up ------------------------------------


def test_templates_fold_and_mark_generation():
    nodes = chat._fold(chat.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% else %}d{% endif %}"))
    assert nodes == [("text", "abcd")]
    render = chat.compile_template("{% for m in messages %}{% if not loop.first %}, {% endif %}{% generation %}{{ m.text }}{% endgeneration %}{% endfor %}.")
    assert render([{"role": "u", "text": "hi"}, {"role": "a", "text": "yo"}]) == ("hi, yo.", [(0, 2), (4, 6)])


@pytest.mark.parametrize("source", ["{{ open('x') }}", "{{ m.__class__.__name__ }}", "{{ [1][0] }}", "{% for m in messages %}", "{% endif %}", "{% import os %}"])
def test_templates_are_closed(source):
    with pytest.raises(ValueError):
        chat.compile_template(source)


def test_turns_and_loss_text_come_back(spark):
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|im_end|><|im_start|>system"), (1, 2, "user", None), (1, 3, "assistant", f"a{chat.GUARD}{chat.GUARD}<\n/s>"),
        (2, None, None, "x"), (2, 5, "assistant", ""), (3, 0, "user", "twice"), (3, 0, "user", "twice"), (None, 0, "user", "no id"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    made = chat.format_conversations(table)
    read = made.select("conv_id", "formatted", chat.read_turns(made.formatted).alias("turns"), chat.read_loss(made.formatted, made.loss_spans).alias("loss")).collect()
    by_id = {r.conv_id: r for r in read}
    assert [tuple(t) for t in by_id[1].turns] == [(role, text or "") for _, _, role, text in sorted(turns[:4], key=lambda t: t[1])]
    assert by_id[1].loss == turns[0][3] + turns[3][3]
    assert "</s>" not in by_id[1].formatted and by_id[1].formatted.count(chat.END) == 4
    assert [tuple(t) for t in by_id[2].turns] == [("", "x"), ("assistant", "")]
    assert Counter(len(r.turns) for r in read) == {4: 1, 2: 2, 1: 1}
    assert conversation_digests(table.limit(0)).count() == 0
