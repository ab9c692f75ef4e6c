import gzip

from flightlake.operators.sizing import measure
from flightlake.sources.filesystem import Location
from flightlake.sources.lines import FilePart, StoredLines


def read_lines(spark, directory: str) -> list[tuple]:
    source = StoredLines(
        spark, tuple(FilePart(*file[:3]) for file in Location(spark, directory).files())
    )
    return sorted(
        source.indexed()
        .lines(measure(source.names()))
        .select("file_name", "line_no", "line")
        .collect()
    )


def test_hidden_files_are_copied_by_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Location, "copy_to")
    file_names = [".a.csv", "_b 100%#é.csv", "_c.csv.gz", "d.csv"]
    for name in file_names:
        content = f"top\n{name}\n".encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(["top", name], 1)
    ]
    assert read_lines(spark, str(tmp_path)) == expected


def test_reads_hidden_file_on_hadoop_only_filesystem(spark, tmp_path, caplog):
    (tmp_path / "_a.csv").write_text("top\n")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.copies.link./in", tmp_path.as_uri()
    )
    assert read_lines(spark, "viewfs://copies/in") == [("_a.csv", 1, "top")]
    assert "No task could copy" in caplog.text
