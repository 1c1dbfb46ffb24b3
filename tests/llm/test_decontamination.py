"""Benchmark questions are found as they stand and with other values."""

from pyspark.sql import functions as F

from billmesh.llm.decontamination import _words, contaminated_documents, template

QUESTION = ("If Anna buys 12 apples for 3 dollars each and gives 12 apples to Ben, "
            "how many dollars has Anna spent on apples in the end?")


def test_changed_values_must_be_changed_alike(spark):
    filler = "some words that stand around it in the text. "
    changed = QUESTION.replace("Anna", "Zoe").replace("12", "40").replace("3", "7")
    texts = {
        1: filler + QUESTION + filler,
        2: filler + changed,
        3: filler + QUESTION.replace("12 apples to", "99 apples to"),  # one value became two
        4: filler * 5,
        5: changed[12:] + filler,  # cut off at the beginning
        6: "", 7: None,
        8: " ".join(QUESTION.split()[:9]),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, QUESTION, "x"), (1, texts[1], "x")],
                                 "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(10, QUESTION), (11, "Too short."), (12, None), (None, QUESTION), (10, QUESTION)],
                                      "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.exact) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == {1: (10, True), 2: (10, False), 5: (10, False)}
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0


def found(spark, texts, questions):
    """{(doc_id, item_id): exact} for texts and questions numbered from 0."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.exact for r in contaminated_documents(docs, benchmark).collect()}


def test_percentages_before_a_question_do_not_hide_it(spark):
    texts = ["Sales rose by 50% last year. " + QUESTION, "From 5 % to 7.5%, 3%x and % 4kg. " + QUESTION]
    assert found(spark, texts, [QUESTION]) == {(0, 0): True, (1, 0): True}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert docs.where(F.size(_words(F.col("text"))) != F.size(template(F.col("text")))).count() == 0


def test_edited_questions_are_found(spark):
    tom = ("Tom has 5 apples. Tom buys 3 more apples at the market and gives 2 of them to his sister. "
           "How many apples does Tom have now?")
    texts = [
        "Some text before. " + QUESTION.replace("and gives", "and then gives"),  # a word added in the middle
        "Some text before. " + tom.replace("Tom", "Bob"),
        "Some text before. " + QUESTION.replace("Anna", "Mary Ann"),
        "Questions For Everyone " + tom,  # a heading runs into the first name
        QUESTION.replace("Anna", "Zoe") + " " + QUESTION.replace("Anna", "Max").replace("12", "9"),
        tom.replace("Tom buys", "Bob buys"),  # one name became two
    ]
    assert found(spark, texts, [QUESTION, tom]) == {
        (0, 0): False, (1, 1): False, (2, 0): False, (3, 1): True, (4, 0): False}


def test_questions_without_windows_are_found_word_for_word(spark):
    questions = ["What is the capital of France?", "Add 1, 2, 3, 4, 5, 6, 7, 8 and 9.", "?!", "Who is Ada Lovelace?"]
    texts = [
        "Quiz: what is the capital\nof France? Paris.", "What is the capital of Spain?", "Now add 1, 2, 3, 4, 5, 6, 7, 8 and 9.",
        "Add 1, 2, 3, 4, 5, 6, 7, 8 and 10.", "Who", "", "Who is Ada Lovelace? Who is Ada Lovelace?",
    ]
    assert found(spark, texts, questions) == {(0, 0): True, (2, 1): True, (6, 3): True}


def test_very_long_runs_of_names_and_number_parts(spark):
    texts = ["Anna " * 100_000 + "sat down. " + QUESTION, "1." * 100_000 + "1 is a number. " + QUESTION, "Mary McDonald"]
    assert found(spark, texts, [QUESTION]) == {(0, 0): True, (1, 0): True}
