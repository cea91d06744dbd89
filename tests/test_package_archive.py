"""The package archive shipped to Python workers imports on its own."""

from __future__ import annotations

import os
import subprocess
import sys
import zipfile
from pathlib import Path

from cellqc.session import package_archive

PACKAGE_ROOT = Path(__file__).resolve().parents[1] / "cellqc"


def test_archive_holds_every_module(tmp_path):
    archive = package_archive(str(tmp_path))
    with zipfile.ZipFile(archive) as zf:
        names = set(zf.namelist())
    wanted = {
        str(p.relative_to(PACKAGE_ROOT.parent))
        for p in PACKAGE_ROOT.rglob("*.py")
        if "__pycache__" not in p.parts
    }
    assert wanted <= names


def test_archive_imports_without_the_source_tree(tmp_path):
    archive = package_archive(str(tmp_path))
    modules = sorted(
        ".".join(p.relative_to(PACKAGE_ROOT.parent).with_suffix("").parts)
        for p in PACKAGE_ROOT.rglob("*.py")
        if "__pycache__" not in p.parts and p.name != "__init__.py"
    )
    code = (
        "import importlib, sys\n"
        f"sys.path.insert(0, {archive!r})\n"
        f"for m in {modules!r}:\n"
        "    mod = importlib.import_module(m)\n"
        f"    assert mod.__file__.startswith({archive!r}), mod.__file__\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr
