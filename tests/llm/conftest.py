import os
from pathlib import Path

ROOT = str(Path(__file__).resolve().parents[2])
# Python workers import the library too; they start with the session.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
