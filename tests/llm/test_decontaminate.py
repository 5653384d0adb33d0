import re

from daytide.llm.decontaminate import find_leaks


def test_planted_items_are_found_and_no_others(spark, prose, odd_docs):
    items = [(i, prose(25 + i, 900 + i)) for i in range(40)] + [(90, None), (91, " "), (92, "tiny")]
    planted = {(i, i % 40) for i in range(0, 120, 3)}
    docs = []
    for i in range(120):
        text = prose(150 + 4 * i, i).split()
        if (i, i % 40) in planted:
            at = (i * 37) % len(text)
            text[at:at] = items[i % 40][1].split()
        docs.append((i, " ".join(text).capitalize()))
    docs = spark.createDataFrame(docs, "doc_id long, text string").union(odd_docs.select(-odd_docs.doc_id, "text"))
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == planted
    assert find_leaks(docs, tests.limit(0)).count() == find_leaks(docs.limit(0), tests).count() == 0


def test_the_answer_must_occur_too(spark, prose):
    question, answer = prose(30, 1), prose(12, 2)
    tests = spark.createDataFrame([(1, question, answer)], "item_id long, question string, answer string")
    docs = spark.createDataFrame([(1, f"{question} {answer}"), (2, question), (3, re.sub("a", "e", question))], "doc_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, tests).collect()] == [1]


def test_short_answers_are_found(spark, prose):
    question = prose(30, 1)
    tests = spark.createDataFrame([(1, question, "Paris"), (2, prose(30, 2), "42 km"), (3, "Who?", "Ann Lee")], "item_id long, question string, answer string")
    texts = [f"{question} It is Paris.", f"{question} It is Rome.", f"{prose(90, 3)} {prose(30, 2)} 42 km {prose(90, 4)}", f"{prose(30, 2)} 42 m", f"{prose(9, 5)} who? Ann Lee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == {(0, 1), (2, 2), (4, 3)}


def test_items_longer_than_a_passage_are_found(spark):
    def text(n, name):
        return " ".join(f"{name}{i}" for i in range(n))

    tests = spark.createDataFrame([(n, text(n, f"w{n}x")) for n in (50, 90, 400, 3000)], "item_id long, text string")
    docs = [(n, f"{text(n % 37 + 11, 'before')} {text(n, f'w{n}x')} {text(70, 'after')}") for n in (50, 90, 400, 3000)]
    docs = spark.createDataFrame([*docs, (1, text(60, "w400x"))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == {(n, n) for n in (50, 90, 400, 3000)}
