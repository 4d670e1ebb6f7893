"""Library test suite. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

import pytest

pytest.register_assert_rewrite("tests.support")
