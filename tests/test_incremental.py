"""Only new and changed files of a folder are read."""

import os

from urnestat.sources.incremental import FolderTable


def test_loads(spark, scratch):
    folder, opened = f"{scratch}/files", []
    os.makedirs(folder)

    def put(**files):
        for name, lines in files.items():
            with open(f"{folder}/{name}", "w") as file:
                file.write("\n".join(lines))

    def read(paths):
        opened.append(sorted(p.rsplit("/", 1)[-1] for p in paths))
        return spark.read.text(paths).selectExpr("_metadata.file_name as source_file", "value").where("value <> ''")

    def load():
        table = FolderTable(spark, folder, f"{scratch}/table", read)
        report = {r[0]: tuple(r)[1:] for r in table.load().collect()}
        return report, sorted(tuple(r) for r in table.rows().collect())

    put(a=["1", "2"], b=["3"], c=["4"], d=["5", "5"])
    assert load() == ({"a": ("new", 0, 2), "b": ("new", 0, 1), "c": ("new", 0, 1), "d": ("new", 0, 2)},
                      [("a", "1"), ("a", "2"), ("b", "3"), ("c", "4"), ("d", "5"), ("d", "5")])
    # b changes, c is emptied, d is written again with the same rows, e is new.
    put(b=["3", "33"], c=["", ""], d=["5", "5", ""], e=["6"])
    want = ({"a": ("unchanged", 2, 2), "b": ("changed", 1, 2), "c": ("changed", 1, 0), "d": ("unchanged", 2, 2), "e": ("new", 0, 1)},
            [("a", "1"), ("a", "2"), ("b", "3"), ("b", "33"), ("d", "5"), ("d", "5"), ("e", "6")])
    assert load() == want
    assert load() == ({name: ("unchanged", n, n) for name, (_, _, n) in want[0].items()}, want[1])
    assert opened == [["a", "b", "c", "d"], ["b", "c", "d", "e"]]
