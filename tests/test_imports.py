import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_library_imports_without_a_session():
    code = (
        "import pkgutil, importlib, barlake\n"
        "names = [m.name for m in pkgutil.walk_packages(barlake.__path__, 'barlake.')]\n"
        "[importlib.import_module(n) for n in names]\n"
        "from pyspark.sql import SparkSession\n"
        "assert SparkSession.getActiveSession() is None\n"
        "print(len(names))\n"
    )
    out = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr
    assert int(out.stdout.strip()) > 20
