"""Tests for the corpus operators."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
