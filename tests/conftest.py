import os
import tempfile

import pytest

from loanbook.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loanbook-tests-")
    return local_session(
        cores=8, shuffle_partitions=8, app="loanbook-tests", warehouse=os.path.join(scratch, "warehouse")
    )
