"""Image queries against their reference SQL, run in DuckDB."""

import pytest

from foldwise.plans import images
from tests.conftest import assert_frames_match

CASES = [
    (images.label_dictionary, images.LABEL_DICTIONARY_SQL, ["class_id"]),
    (images.load_class_subset, images.LOAD_CLASS_SUBSET_SQL, ["pos"]),
    (images.images_in_subset, images.IMAGES_IN_SUBSET_SQL, ["image_id"]),
    (images.images_decode_labels, images.IMAGES_DECODE_LABELS_SQL, ["image_id"]),
    (images.validate_images, images.VALIDATE_IMAGES_SQL, ["image_id"]),
    (images.images_validation_split, images.IMAGES_VALIDATION_SPLIT_SQL, ["image_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_frames_match(query(spark, data_dir), sql, data_dir, key, tol=1e-9)
