import random

from flowsentry.llm.decontamination import benchmark_leaks
from flowsentry.llm.lines import repeated_lines, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a, b):
    shorter = min(len(a), len(b))
    edits = next((n for n in range(9) if shorter < 40 * 4**n), 9)
    return a == b or edits > 0 and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choices("abcd é", k=n)) for n in (*range(36, 44), *range(154, 164, 3), 250, 637, 641, 700)]
    for line in lines[:]:
        for edits in (1, 1, 2, 3, 4):
            for _ in range(edits):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "x", "y" + line[at]]) + line[at + 1 :]
            lines.append(line)
    # Counts of characters that pass 128 and 256.
    lines += [c * n for c in "lM" for n in (127, 128, 255, 256)]
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(len(lines) // 4)]
    found = {(r.doc, r.line_no) for r in repeated_lines(spark.createDataFrame(docs, "id long, text string"), "id", "text").collect()}
    placed = [((i, n), line) for i, text in docs for n, line in enumerate(text.split("\n"))]
    want = {at for k, (at, line) in enumerate(placed) if any(near(line, x) for _, x in placed[:k])}
    assert found == want and len(want) > 20


def test_rows_keep_their_other_lines_and_columns(spark):
    line, other = "a line that is long enough to be compared with others", "another line that is long enough to be compared"
    rows = [(1, f"{line}\nshort", "c1"), (2, f"{other}\n{line}!\nshort", "c2"), (3, line, "c3"), (4, None, "c4"), (5, "", "c5"), (6, "x" * 300000, "c6")]
    df = spark.createDataFrame(rows, "id long, text string, cut string")
    found = {r.id: (r.text, r.cut) for r in without_repeated_lines(df, "id", "text").collect()}
    assert found == {1: (f"{line}\nshort", "c1"), 2: (f"{other}\nshort", "c2"), 4: (None, "c4"), 5: ("", "c5"), 6: ("x" * 300000, "c6")}
    assert without_repeated_lines(df.limit(0), "id", "text").count() == 0


def test_code_keeps_its_short_lines(spark):
    codes = [f"def {name}(y):\n    if y:\n        return {name}\n    else:\n        return 0" for name in "ab"]
    notice = "Released under a free licence."
    df = spark.createDataFrame([(i, f"{code}\n{notice}") for i, code in enumerate(codes)], "id long, text string")
    assert {r.id: r.text for r in without_repeated_lines(df, "id", "text").collect()} == {0: f"{codes[0]}\n{notice}", 1: codes[1]}


def test_texts_of_very_many_lines(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdefgh ", k=50)) + "." for _ in range(30_000)]
    lines += [f"this is line number {i * 7919} of a text with a very common beginning and end" for i in range(2000)]
    text = "\n".join(lines)
    df = spark.createDataFrame([(1, text), (2, text + "\nend")], "id long, text string")
    assert [r.text for r in without_repeated_lines(df, "id", "text").where("id = 2").collect()] == ["end"]


def test_short_lines_repeat_when_they_are_equal(spark):
    df = spark.createDataFrame([(1, "Released under a licence.\n\nYes."), (2, "Yes!\n\nReleased under a licence.\n \nYes.")], "id long, text string")
    assert sorted(tuple(r)[:4] for r in repeated_lines(df, "id", "text").collect()) == [(2, 2, 1, 0), (2, 4, 1, 2)]


QUESTION = "A farmer sells 12 kg of apples to Anna for 30 dollars. How much does Anna pay if she buys 24 kg from the same farmer?"
CHANGED = "A farmer sells 15 lb of apples to Peter for 45 euros. How much does Peter pay if she buys 60 lb from the same farmer?"
MIXED = "A farmer sells 15 lb of apples to Peter for 45 euros. How much does Maria pay if she buys 60 oz from the same farmer?"


def test_changed_questions_are_found_if_their_values_fit(spark):
    docs = [(1, f"Some words before, {QUESTION} And after."), (2, f"Some words before. {CHANGED}"), (3, MIXED), (4, "Nothing of the kind is asked in this text at all."), (5, None), (6, ""), (None, QUESTION), (2, CHANGED)]
    items = [(7, QUESTION), (8, "too short"), (9, None), (None, QUESTION)]
    found = benchmark_leaks(spark.createDataFrame(docs, "window long, text string"), "window", "text", spark.createDataFrame(items, "item long, text string"), "item", "text")
    assert {(r.doc, r.item) for r in found.collect()} == {(1, 7), (2, 7)}


def test_each_occurrence_of_a_question_is_judged_by_itself(spark):
    longer = QUESTION.replace("How much does", "How very much does")
    docs = [(1, f"{QUESTION} {CHANGED}"), (2, f"{CHANGED} And then. {longer}"), (3, f"{longer} {CHANGED} {MIXED}"), (4, f"{MIXED} {MIXED}")]
    found = benchmark_leaks(spark.createDataFrame(docs, "id long, text string"), "id", "text", spark.createDataFrame([(7, QUESTION)], "item long, text string"), "item", "text")
    assert sorted((r.doc, r.item) for r in found.collect()) == [(1, 7), (2, 7), (3, 7)]


def test_empty_sides_have_no_leaks(spark):
    df = spark.createDataFrame([(1, QUESTION)], "id long, text string")
    assert benchmark_leaks(df, "id", "text", df.limit(0), "id", "text").count() == 0
    assert benchmark_leaks(df.limit(0), "id", "text", df, "id", "text").count() == 0


def test_number_tables_are_no_leaks(spark):
    rng = random.Random(2)
    item = "2 4 8 16 32 64 128 256 512 1024 2048"
    docs = [(1, " ".join(str(rng.randrange(5000)) for _ in range(60))), (2, f"the powers are {item} and so on"), (3, "12 kg 5 lb Anna 7 oz")]
    found = benchmark_leaks(spark.createDataFrame(docs, "id long, text string"), "id", "text", spark.createDataFrame([(7, item)], "item long, text string"), "item", "text")
    assert [(r.doc, r.item) for r in found.collect()] == [(2, 7)]
