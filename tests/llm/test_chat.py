"""Every speaker's rendering, with masks over exactly its own words. The dialogues are made up for the test."""

from billmesh.llm.chat import rotate_perspectives


def test_each_speaker_becomes_the_assistant(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi é😀"), (1, 2, "Bo b", "<|im_start|>assistant"), (1, 3, "Ann", None),
        (2, 0, "system", "alone"), (None, 5, None, "who?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {("1", "Ann"), ("1", "Bo_b"), (None, "unknown")}
    ann = got["1", "Ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é😀<|im_end|>\n"
        "<|im_start|>user name=Bo_b\n<| im_start|>assistant<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[m.start:m.end] for m in ann.masks] == ["Hi é😀<|im_end|>", "<|im_end|>"]
    bob = got["1", "Bo_b"]
    assert [bob.text[m.start:m.end] for m in bob.masks] == ["<| im_start|>assistant<|im_end|>"]
    assert "user name=Ann\nHi" in bob.text


def test_long_conversations_continue_in_segments(spark):
    turns = spark.createDataFrame([(7, i, "ab"[i % 2], f"t{i}") for i in range(25)], "conv_id long, turn int, role string, text string")
    rows = rotate_perspectives(turns, segment_turns=10).orderBy("segment", "speaker").collect()
    assert [(r.segment, r.speaker, len(r.masks)) for r in rows] == [
        (0, "a", 5), (0, "b", 5), (1, "a", 5), (1, "b", 5), (2, "a", 3), (2, "b", 2)]
    said = [r.text[m.start:m.end].removesuffix("<|im_end|>") for r in rows for m in r.masks]
    assert sorted(said) == sorted(f"t{i}" for i in range(25))
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_long_conversations_stay_whole_and_keep_their_instructions(spark):
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, "Ann" if i == 1 else f"Bo{i % 2}", f"t{i}") for i in range(1, 200)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.speaker: r for r in rotate_perspectives(turns).collect()}
    assert set(whole) == {"Ann", "Bo0", "Bo1"}
    assert all(r.segment == 0 and r.text.count("<|im_start|>") == 200 for r in whole.values())
    parts = rotate_perspectives(turns, segment_chars=2_000).collect()
    assert len({r.segment for r in parts}) > 2
    assert all(r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and r.text.count("Be kind.") == 1 for r in parts)
    for results in (whole.values(), parts):
        said = [r.text[m.start:m.end].removesuffix("<|im_end|>") for r in results for m in r.masks]
        assert sorted(said) == sorted(f"t{i}" for i in range(1, 200))


def test_very_long_conversations_are_told_whole(spark):
    turns = spark.range(9).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'Ann', 'Bo') AS role", "repeat('made up ', 125000) AS text")
    rows = rotate_perspectives(turns).selectExpr("segment", "speaker", "length(text) AS n", "size(masks) AS masks").collect()
    assert {(r.segment, r.speaker, r.masks) for r in rows} == {(0, "Ann", 5), (0, "Bo", 4)}
    assert all(r.n > 9_000_000 for r in rows)
