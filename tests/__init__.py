import pytest

pytest.register_assert_rewrite("tests.sample", "tests.support")
