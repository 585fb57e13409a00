import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from trendlake.llm.encoding import DEFAULT_TOKENIZER
from trendlake.operators.skew import BROADCAST_BYTES_SETTING
from trendlake.operators.slices import SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session that simulates a large corpus by disabling broadcasts and forcing work into multiple tasks."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "100")
    return session


@pytest.fixture(scope="session")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
