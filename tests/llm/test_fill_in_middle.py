import hashlib
import random
import re

import numpy as np
import pytest

from deliverlake.llm import fill_in_middle as fim


@pytest.mark.parametrize("size, kind", [(1, fim.ArrayContainer), (4096, fim.ArrayContainer), (4097, fim.BitmapContainer), (30000, fim.BitmapContainer)])
def test_scattered_members(size, kind):
    members = np.sort(np.random.default_rng(size).choice(fim.BLOCK // 2, size, replace=False) * 2)
    box = fim.container(members)
    assert isinstance(box, kind)
    assert all(box.select(k) == members[k] for k in {0, size // 3, size // 2, size - 1})


def test_runs_of_members():
    members = np.concatenate([np.arange(5, 900), np.arange(2000, 2001), np.arange(40000, fim.BLOCK)])
    box = fim.container(members)
    assert isinstance(box, fim.RunContainer) and [box.select(k) for k in range(len(members))] == members.tolist()


def by_definition(text, doc_id):
    """The cut made with plain string work."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    out = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < 50 else f"<P>{p}<S>{s}<M>{m}"
    return len(lines), "spm" if h[3] % 100 < 50 else "psm", len(p), len(m), out


def texts():
    rng = random.Random(5)
    out = [None, "", "\n", "\n\n", "a", "a\nb", "a\r\nb\x0bc\u2028d\n", "has <P> inside\nx", "<M", "<\n<\nS>\n", "😀\né\n漢字\n"]
    out += ["".join(rng.choice("ab \n<>é😀") for _ in range(rng.randrange(80))) for _ in range(300)]
    return out + ["\n" * 200_000, "é\n" * 100_000, "".join(rng.choice("x\n") for _ in range(150_000)), "y" * 70_000 + "\n" + "z" * 70_000]


def test_cuts_and_restored_texts(spark):
    rows = [(None if i == 9 else i, t, "clash", True) for i, t in enumerate(texts())] + [(1, "a\nb", "again", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output boolean")
    cut = docs.select("doc_id", "text", fim.fill_in_middle(docs["text"], docs["doc_id"]).alias("c"))
    found = cut.select("*", fim.restore(cut["c.output"], cut["c.form"]).alias("restored")).collect()
    assert len(found) == len(rows) and {r.c.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.c) == by_definition(r.text, r.doc_id), ascii((r.text or "")[:50])
        assert r.restored == (r.text or "")
    new = fim.rearrange_documents(docs)
    assert new.dtypes == docs.dtypes and new.limit(0).count() == 0
    assert {r.text for r in new.collect()} == {r.c.output for r in found}


def test_share_of_documents(spark):
    layout = fim.Layout(share=30, suffix_first=0)
    forms = [fim.rearrange("a\nb\nc", str(i), layout)["form"] for i in range(2000)]
    assert set(forms) == {"plain", "psm"} and 0.25 < forms.count("psm") / len(forms) < 0.35
