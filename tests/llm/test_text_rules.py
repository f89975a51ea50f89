"""Text scans against plain regular expressions and worked examples.  All identifiers and secrets are made up."""

import itertools
import random
import re
import time

from plinth.llm import line_rules, main_text, personal_data, secrets

BASE = {
    0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    2: r"[0-9]([\x20-]?[0-9])+",
    3: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def brute_formats(text):
    found = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, kind != 1 or all(int(p) < 256 for p in m[0].split(".")), 13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)
            if good[kind]:
                found.append((*m.span(), kind))
    return found


def test_identifiers_match_plain_patterns():
    rng = random.Random(2)
    for letters in ("a.@-_%+1 b", "0123456789.  -", "+0123456789 ()-.", "12.34.2550x+@ab"):
        for _ in range(5000):
            text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
            assert personal_data.known_formats(text) == brute_formats(text), text


def test_patterns_find_unseen_identifiers(spark):
    # Made-up identifiers: phone numbers teach the pattern, one member number has an unknown shape.
    rows = [(i, f"Please call me at +49 30 1234 5{i:03d} today") for i in range(12)]
    rows += [(20, "Please call me at EXT-99881 today"), (21, "It costs EXT-77881 today"), (22, None), (22, None)]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end, s.kind) for s in found[20]["all"]] == [(18, 27, 3)] and found[20].base == []
    assert found[21]["all"] == [] == found[22]["all"]
    assert all(found[i]["all"] == found[i].base and len(found[i].base) == 1 for i in range(12))


def test_slots_are_filled_by_whole_identifiers():
    # Made-up identifiers.
    for string in ("555 123 4567", "(555) 123-4567", "030 1234 5678", "EXT 99881", "DE89 3704 0044 0532 0130 00", "river_fan", "M-" + "17" * 60):
        for before, after in (("", " today"), ("", "."), ("<", ">, or not"), ("'", "' 5")):
            text = f"call me at {before}{string}{after}"
            words = [m.span() for m in re.finditer(r"\S+", text)]
            start, end = personal_data._filler(text, words, 3)
            assert text[start:end] == string, text
    assert personal_data._filler("(river_fan), too", [(0, 12), (13, 16)], 0) == (1, 10)


def test_most_unseen_identifiers_are_found(spark):
    # Made-up identifiers: of all strings after each phrase, a sixth has no known format.
    rng = random.Random(5)
    shapes = ["{:03d} {:03d} {:04d}", "({:03d}) {:03d}-{:04d}", "user_{:03d}{:03d}{:04d}", "AB {:03d} {:03d} {:04d}"]
    phrases = ["You can reach me at {} any time", "My new contact: {}", "Please send it to {}, thank you"]
    rows, planted = [], {}
    for i in range(720):
        number = rng.randrange(1000), rng.randrange(1000), rng.randrange(10_000)
        known = "reader{}.{}.{}@example.org" if i % 2 else "+49 {:03d} {:03d} {:04d}"
        string = (shapes[i // 6 % 4] if i % 6 == 0 else known).format(*number)
        text = phrases[i // 24 % 3].format(string)
        rows.append((i, text))
        if i % 6 == 0:
            planted[i] = (text.index(string), text.index(string) + len(string))
    rows += [(1000 + i, f"You can reach the river at {i} and wait, my dear contact, at {1000 + i} Long Road") for i in range(200)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    new = {r.doc_id: [(s.start, s.end) for s in r["all"] if s not in r.base] for r in found}
    assert sum(new[i] == [span] for i, span in planted.items()) >= 0.9 * len(planted)
    assert not any(spans for i, spans in new.items() if i not in planted)


def test_everyday_words_before_identifiers_are_left_out_of_the_search(spark):
    # Made-up addresses: the same number follows everyday words and a real phrase.
    support = [(p, f"reader{i}@example.org") for p in ("of the _", "write to _") for i in range(8)]
    strings = [("of the _", f"word{i}") for i in range(11)] + [("write to _", f"word{i}") for i in range(10)]
    support, strings = (spark.createDataFrame(rows, "pattern string, string string") for rows in (support, strings))
    assert [r.pattern for r in personal_data.promising_patterns(support, strings).collect()] == ["write to _"]


def test_leaving_patterns_out_of_the_search_loses_no_identifier(spark):
    # Made-up identifiers.  "call me _" teaches the extensions.  Only these make up for the few known numbers after "dial now _",
    # and in turn what follows "dial now _" for those after "ring at _".
    known = lambda i: f"+49 30 1234 5{i:03d}"
    texts = [f"call me {known(i)}" for i in range(100)] + [f"call me EXT-{i}" for i in range(20)]
    texts += [f"dial now {known(i)}" for i in range(6)] + [f"dial now EXT-{i}" for i in range(20)] + [f"dial now OFFICE-{i}" for i in range(6)]
    texts += [f"ring at {known(i)}" for i in range(5)] + [f"ring at OFFICE-{i}" for i in range(6)] + ["ring at DESK-1", "ring at DESK-2"]
    texts += [f"some of the {known(i)}" for i in range(7)] + [f"some of the word{i}" for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: len(r["all"]) for r in personal_data.personal_data(docs, personal_data.Learning(first_texts=1)).collect()}
    assert [i for i, t in enumerate(texts) if found[i] != (" of the word" not in t)] == []


def test_pattern_map_marks_its_patterns(spark):
    words, others = (["".join(w) for w in itertools.product(letters, repeat=3)] for letters in ("abcdefghijklm", "nopqrstuvwxyz"))
    patterns = [f"{w} é _" for w in words]
    known = personal_data.pattern_map(spark.createDataFrame([(p,) for p in [*patterns, "contact: _"]], "pattern string"))
    # "a" stands in every slot, and in no other place.
    assert all(personal_data.mentions(p.replace("_", "a"), [], known)[0][3:] == ("a", [p]) for p in patterns)
    assert personal_data.mentions("Contact: a", [], known)[0][3:] == ("a", ["contact: _"])
    assert sum(personal_data.mentions(f"{w} é a", [], known) != [] for w in others) < 20


def test_secrets():
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice(["token", "API_KEY", "api", "key", "'", " ", "=", ":", "abcdef12", "AKIA", "A1B2", "ſ"]) for _ in range(12))
        want = [(*m.span(), 0) for m in re.finditer(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 8]
        want += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert secrets.known_formats(text) == sorted(want, key=lambda s: (s[0], s[2])), text
    random_string = "q7Zt2LxV9bKw4NcR8yHd3MfJ"
    assert secrets.find_secrets(f"see {random_string} here") == ([], [(4, 28, 3)])
    for harmless in ("internationalisation-and-localisation", "123e4567-e89b-12d3-a456-426614174000", "abcdefghijklmnop0123456789", None, ""):
        assert secrets.find_secrets(harmless) == ([], [])


def test_random_strings_of_one_letter_case_and_in_paths():
    # Made-up keys, drawn at random.
    rng = random.Random(7)
    for letters in ("abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"):
        for length in (20, 24):
            keys = ["".join(rng.choices(letters, k=length)) for _ in range(1000)]
            assert sum(secrets.find_secrets(k)[1] != [] for k in keys) > 950
    key = "q7Zt2LxV9bKw4NcR8yHd3MfJ"
    assert secrets.find_secrets(f"/sample-app/{key}")[1] == [(0, 36, 3)]
    for harmless in (f"/app/{key}example", "covid19vaccineinformation", "/sample-app/internationalisation/2024/list"):
        assert secrets.find_secrets(harmless) == ([], [])


def test_repeated_windows_and_lines():
    rng = random.Random(6)
    for _ in range(400):
        words = [rng.choice("ab") for _ in range(rng.randrange(60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert line_rules.repeated_words([w.encode() for w in words]) == len(covered)
    text = "A b.\n \nA b.\nA b. \n\u00a0x #*"
    assert line_rules.judge(text)[:5] == (8, 13, 2, 1, 0)  # a no-break space doesn't separate words


def test_line_rules_keep_prose_and_reject_page_furniture():
    prose = "The old river rose again in spring.\nPeople moved their boats up the bank, as they did every year.\nNobody was surprised, and work went on."
    assert line_rules.judge(prose)[5:] == (False, True, prose)
    mixed = line_rules.judge(f"{prose}\nHome | News | Sport | Contact | About\nSubscribe to our letter")
    assert mixed[6] and mixed[7] == prose
    menu = " | ".join(f"entry{i}" for i in range(40))
    assert line_rules.judge(menu)[5:7] == (False, False)
    assert line_rules.judge(None) == (0, 0, 0, 0, 0, True, False, "")


def test_stock_phrases_fail_a_line_only_when_they_fill_much_of_it():
    rules = line_rules.Rules()
    for prose in (
        "Analog in total darkness, the old clock went on.",
        "Few historians still subscribe to this view of the war.",
        "Children who read more books find school easier.",
        "The court found that the privacy policy was too vague.",
    ):
        assert not line_rules.line_fails(prose, rules)
    for furniture in (
        "All rights reserved.", "© 2020 The River Company and its partners. All rights reserved.", "Click here",
        "Privacy policy Terms of use Contact", "We use cookies to improve this site.", "Follow us on all channels",
    ):
        assert line_rules.line_fails(furniture, rules)
    text = "The old river rose again in spring, and those who subscribe to the daily flood report moved their boats up the bank before the evening came."
    assert line_rules.judge(text)[5:] == (False, True, text)


def test_good_documents_keep_columns(spark):
    prose = "The old river rose again in spring, and people moved their boats up the bank before the evening came and it was dark."
    rows = [(1, prose, "kept"), (2, None, "x"), (3, f"{prose}\nClick here", "kept"), (3, f"{prose}\nClick here", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    good = line_rules.good_documents(docs)
    assert good.columns == docs.columns and sorted(map(tuple, good.collect())) == [(1, prose, "kept"), (3, prose, "kept"), (3, prose, "kept")]


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">First</a><li><a href="/b">Second</a></ul></nav>
<div class="cookie-notice">We use cookies to improve this site, and ask for your consent.</div>
{open}<h1>Rivers &amp; boats</h1><p>The river <b>rose</b> again in\n   spring&nbsp;and stayed high.<p>People moved &lt;their&gt; boats up the bank.{close}
<aside><p>Other stories that you may like to read on a quiet evening.</p></aside>
<section id="comments"><article><p>I liked this article very much, thank you for writing it.</p></article></section>
<form><label>Your name</label><input></form><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_marked_and_plain_pages():
    want = "Rivers & boats\nThe river rose again in spring and stayed high.\nPeople moved <their> boats up the bank."
    for before, after in (("<article>", "</article>"), ("<div class='post-content'>", "</div>"), ("<div>", "</div>")):
        assert main_text.main_text(PAGE.format(open=before, close=after)) == want
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_main_text_inside_forms_and_layout_elements():
    text = "The river rose again in spring and stayed high.\nPeople moved their boats up the bank, as they did every year."
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    comments = f"<div id='comments'><article><p>{'I liked this very much, thank you. ' * 30}</p></article></div>"
    teaser = "<aside><div class='content'><p>Another story that you may like to read.</p></div></aside>"
    for wrapper in ("<form id='page'>{}</form>", "<div class='layout with-sidebar'>{}</div>", "<form><div class='has-nav'>{}</div></form>"):
        for inner in (f"<article>{body}</article>", f"<div>{body}</div>"):
            page = wrapper.format(f"<nav><a href='/'>Home</a></nav>{inner}{teaser}{comments}<footer>All about this site.</footer>")
            assert main_text.main_text(f"<body>{page}</body>") == text
    assert main_text.main_text(f"<div class='promo-page'><p>Buy one today.</p><article>{body}</article></div>") == text


def test_class_names_are_weak_evidence():
    lines = ["The river rose again in spring and stayed high.", "People moved their boats up the bank."]
    body = "".join(f"<p>{line}</p>" for line in lines)
    for form in (
        "<article><div class='widget-text'>{}</div></article>",
        "<div class='elementor-widget-container'>{}</div>",
        "<div class='site comments-closed'><article>{}</article></div>",
        "<div class='row social-science'>{}</div>",
        "<svg/><div>{}</div>",
        "<object data='x'><div>{}</div>",
    ):
        assert main_text.main_text(f"<nav><a href='/'>Home</a></nav>{form.format(body)}<footer>About us</footer>") == "\n".join(lines), form
    links = "<ul><li><a href='a'>One</a><li><a href='b'>Two</a></ul>"
    assert main_text.main_text(f"<article>{body}{links}{body}</article>").split("\n") == [*lines, "One", "Two", *lines]
    for name in ("comment-body", "post-comments", "site-footer", "cookie-notice"):
        assert main_text.main_text(f"<article>{body}</article><div class='{name}'>{body}</div>") == "\n".join(lines), name


def test_neighbours_decide_on_blocks_that_say_little():
    page = "<div><p>The river rose again in spring and stayed high.</p><p>1908</p><p>People moved their boats up the bank.</p></div>"
    alone = main_text.Costs(neighbour=0, same_part=0)
    assert "1908" in main_text.main_text(page).split("\n") and "1908" not in main_text.main_text(page, alone)


def test_unclosed_tags_take_linear_time():
    for part in ("<b>word", "<b><p>word", "<div>word", "<object>word", "<p><a href='x'>word"):
        start = time.process_time()
        main_text.main_text(part * 16_000)
        assert time.process_time() - start < 5, part


def test_minimum_cut_is_minimal():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randrange(1, 7)
        scores = [rng.choice([-3, -1, 0, 0.5, 1, 2]) for _ in range(n)]
        edges = [(a, b, rng.choice([0.5, 1.5])) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(side):
            return sum(abs(s) for s, c in zip(scores, side) if (s > 0) != c and s) + sum(w for a, b, w in edges if side[a] != side[b])

        assert abs(cost(main_text.minimum_cut(scores, edges)) - min(map(cost, itertools.product([True, False], repeat=n)))) < 1e-6
