"""End-to-end test that each stage removes its injected cases and preserves clean documents."""

import shutil
from pathlib import Path

import corpus_pipeline
from tallystar.llm.corpus import read_table
from tallystar.scratch import checkpoint_frame, ensure_checkpoint_dir
from tests.llm.invented import collect_by_doc_id, replace_words, make_df, generate_text

# Synthetic toxic text built from the sample corpus vocabulary.
TOXIC_TEXT = "you stupid idiot, worthless moron, pathetic loser, disgusting clown"


def test_each_stage_removes_its_injected_cases(spark, medium, tmp_path, monkeypatch):
    benchmark_text = read_table(spark, medium, "benchmark").first().text
    passage = generate_text("passage", 60)
    texts = {
        "clean": generate_text("clean", 300),
        "toxic": f"{generate_text('toxic', 80)} {TOXIC_TEXT}",
        "copy": generate_text("clean", 300),
        "near copy": replace_words(generate_text("clean", 300), [100, 200]),
        "origin": f"{generate_text(1, 90)} {passage} {generate_text(2, 90)}",
        "quoting": f"{generate_text(3, 90)} {passage} {generate_text(4, 90)}",
        "leaking": f"{generate_text(5, 90)} {benchmark_text} {generate_text(6, 90)}",
    }
    names_by_id = dict(enumerate(texts, start=1_000_000))
    rows = [
        (doc_id, texts[name], "en", "src1", len(texts[name]))
        for doc_id, name in names_by_id.items()
    ]
    corpus_df = read_table(spark, medium, "documents").union(
        make_df(spark, rows, "documents")
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{medium}/{table}.parquet", tmp_path)

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            checkpoint_frame(docs)
        ) or stage(spark, docs, data_dir)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    existing_tables = set(Path(ensure_checkpoint_dir(spark)).glob("table-*"))
    mixture_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        len(existing_tables ^ set(Path(ensure_checkpoint_dir(spark)).glob("table-*")))
        == 1
    )

    injected_rows = [
        collect_by_doc_id(docs.where("doc_id >= 1000000"), "doc_id", "text")
        for docs in stage_inputs
    ]
    remaining = [
        {names_by_id[doc_id]: text for doc_id, text in rows} for rows in injected_rows
    ]
    dropped = [
        before.keys() - after.keys() for before, after in zip(remaining, remaining[1:])
    ]
    assert dropped == [{"toxic"}, {"copy", "near copy"}, set(), {"leaking"}]
    unchanged = {name: texts[name] for name in ("clean", "origin")}
    assert remaining[-1] == {
        **unchanged,
        "quoting": f"{generate_text(3, 90)} {generate_text(4, 90)}",
    }
    assert all(docs.dtypes == corpus_df.dtypes for docs in stage_inputs)
    assert stage_inputs[-1].where("n_chars != length(text)").isEmpty()
    assert set(collect_by_doc_id(mixture_df, "doc_id", "text")) < set(
        collect_by_doc_id(stage_inputs[-1], "doc_id", "text")
    )
    assert set(collect_by_doc_id(mixture_df, "epoch")) == {0, 1}
