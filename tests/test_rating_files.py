"""Training on rating exports that arrive as text files."""

from __future__ import annotations

from feedrank.plans import line_jobs


def test_files_with_mixed_line_ends(spark, tmp_path):
    # Ratings made up for the test: a user's offset plus an item's.
    lines = [f"{u}::{i}::{1 + u % 3 + i % 2}.0" for u in range(30) for i in range(20)]
    (tmp_path / "a.txt").write_bytes("\r\n".join(lines[:300]).encode())
    (tmp_path / "b.txt").write_bytes(("\r".join(lines[300:]) + "\n\nnot a rating\n").encode())
    row = line_jobs.train_on_rating_files(spark, str(tmp_path)).first()
    assert row.ratings == 600 and 150 < row.heldout < 250 and row.scored == row.heldout
    assert row.rmse < 0.5 * row.mean_rmse


def test_no_rating_at_all(spark, tmp_path):
    (tmp_path / "a.txt").write_text("nothing\n")
    assert tuple(line_jobs.train_on_rating_files(spark, str(tmp_path)).first()) == (0, 0, 0, None, None)
