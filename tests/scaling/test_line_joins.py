import re

from emberline.llm.line_templates import find_recurring_lines
from emberline.llm.tables import MAX_HOT_KEYS_SETTING
from tests.llm.corpus import create_documents_df, generate_text


def test_unique_lines_are_filtered_before_join(
    spark, configure, as_on_a_cluster, capsys
):
    configure(MAX_HOT_KEYS_SETTING, 10)
    # Each synthetic document has one line shared by a group of three, then twenty unique lines.
    texts = [
        "\n".join(
            [
                generate_text(f"shared {n // 3}", 8),
                *(generate_text(f"{n} {i}", 8) for i in range(20)),
            ]
        )
        for n in range(90)
    ]
    recurring_df = find_recurring_lines(
        create_documents_df(spark, list(enumerate(texts)))
    )
    actual = sorted((row.doc_id, row.line_no) for row in recurring_df.collect())
    assert actual == [(n, 0) for n in range(90)]
    recurring_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 90 <= max(map(float, shuffle_row_counts)) < 300
