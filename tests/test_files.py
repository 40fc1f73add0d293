import datetime as dt
import os

from recordflow.plans import files

T = dt.datetime(2026, 3, 1)


def _tree(spark):
    rows = [
        ("r/a.txt", T, 4, b"a\nb\n"),
        ("r/sub/b.txt", T, 1, b"c"),
        ("r/empty.txt", T, 0, b""),
        ("r/_h", T, 1, b"x"),
        ("r/.d", T, 1, b"y"),
        ("r/sub/.hidden/c.txt", T, 2, b"zz"),
        # made up for the test: CRLF lines and a trailing invalid UTF-8 byte
        ("r/sub/crlf.txt", T, 12, b"x, y\r\n\r\nz\xff"),
        ("q/a.txt", T, 1, b"q"),
    ]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary")


def test_inventories(spark):
    flat = sorted(tuple(r) for r in files.inventory(_tree(spark), "r").collect())
    assert flat == [("r/a.txt", "a.txt", 4)]
    deep = sorted(tuple(r) for r in files.inventory(_tree(spark), "r", recursive=True).collect())
    assert deep == [("r/a.txt", "a.txt", 4), ("r/sub/b.txt", "b.txt", 1),
                    ("r/sub/crlf.txt", "crlf.txt", 12)]


def test_whole_texts_lines_and_folders(spark):
    tree = _tree(spark)
    texts = {r.path: (r.text, r.lines) for r in files.whole_texts(tree).collect()}
    assert texts["r/a.txt"] == ("a\nb\n", 2)
    assert texts["r/sub/crlf.txt"] == ("x, y\r\n\r\nz�", 3)
    assert "r/_h" not in texts and "r/empty.txt" not in texts and "r/sub/.hidden/c.txt" not in texts
    lines = sorted((r.path, r.line_no, r.line) for r in files.lines_of(tree).collect())
    assert [x for x in lines if x[0] == "r/sub/crlf.txt"] == [
        ("r/sub/crlf.txt", 0, "x, y"), ("r/sub/crlf.txt", 1, ""), ("r/sub/crlf.txt", 2, "z�")]
    folders = {r.folder: (r.files, r.bytes) for r in files.folder_totals(tree).collect()}
    assert folders == {"r": (1, 4), "r/sub": (2, 13), "q": (1, 1)}
    counts = dict(files.tree_word_counts(tree).collect())
    assert counts["x"] == 1 and counts[""] == 2 and counts["z�"] == 1


def test_read_tree_of_a_real_folder(spark, scratch):
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "sub"))
    os.makedirs(os.path.join(root, "void"))
    for rel, data in [("a.txt", b"a\nb\n"), ("sub/b.txt", b"c"), ("empty.txt", b""),
                      ("_h", b"x"), (".d", b"y")]:
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    tree = files.read_tree(spark, root)
    prefix = tree.select("path").first().path.rsplit("/tree/", 1)[0] + "/tree"
    flat = [(r.name, r.length) for r in files.inventory(tree, prefix).collect()]
    deep = sorted((r.name, r.length) for r in files.inventory(tree, prefix, recursive=True).collect())
    assert flat == [("a.txt", 4)]
    assert deep == [("a.txt", 4), ("b.txt", 1)]
