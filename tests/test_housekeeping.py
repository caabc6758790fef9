import shutil
from pathlib import Path

from starcast.cli import main
from starcast.sources.commits import CommitLog, KeyedTable
from tests.support import assert_same_rows, table


def test_table_is_readable_without_superseded_folders(spark, tmp_path, capsys):
    keyed_table = KeyedTable(spark, str(tmp_path / "whole"), ["key"], max_deltas=1)
    for batch_id in range(4):
        keyed_table.upsert(
            table(
                spark, "key int, value int", [(0, batch_id), (batch_id + 1, batch_id)]
            ),
            f"batch-{batch_id}",
        )
    main(["superseded", str(tmp_path / "whole")])
    superseded_paths = [
        Path(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()
    ]
    assert [folder.parent.name[:6] for folder in superseded_paths] == [
        "000001",
        "000002",
    ]

    def ignore_superseded(parent, names):
        return [name for name in names if Path(parent, name) in superseded_paths]

    vacuumed_table = KeyedTable(
        spark,
        str(
            shutil.copytree(
                tmp_path / "whole", tmp_path / "lean", ignore=ignore_superseded
            )
        ),
        ["key"],
    )
    assert_same_rows(vacuumed_table.read(), [(0, 3), (1, 0), (2, 1), (3, 2), (4, 3)])
    assert vacuumed_table.has("batch-0") and vacuumed_table.superseded_folders() == []


def test_append_only_table_has_no_superseded_folders(spark, tmp_path, capsys):
    commit_log = CommitLog(spark, str(tmp_path))
    for label in ("first", "second"):
        commit_log.append(label, rows=table(spark, "key int", [(1,)]))
    main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out == ""
