"""Test the image jobs against a reference decoder."""

import hashlib
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from panewright import cli
from panewright.plans.images import (
    classify_folders,
    profile_folders,
    store_thumbnails,
    validate_folder,
)
from panewright.queries import images
from panewright.sources import file_tasks
from panewright.sources.files import FILE_SCHEMA
from panewright.sources.images import decode_images, read_images
from panewright.sources.tables import read_table
from tests.pictures import (
    PNG_SIGNATURE,
    decode_png,
    make_grey_jpeg,
    generate_random_pixels,
    encode_png,
    get_image_shape,
    to_bgr_bytes,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    count_read_and_shuffled_rows,
    run_sql,
)

MODES_BY_CHANNEL_COUNT = {1: 0, 3: 16, 4: 24}
PHOTO_PATH_PATTERN = r"photos/[^/]+/[^/]*\.jpg"


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_file_contents(data_dir, pattern=".*") -> dict[str, bytes]:
    _, rows = run_sql(data_dir, "SELECT file_path, content FROM stored_files")
    return {path: content for path, content in rows if re.fullmatch(pattern, path)}


def test_tree_ingest(spark, data_dir):
    expected = []
    for path, content in load_file_contents(data_dir, PHOTO_PATH_PATTERN).items():
        if shape := get_image_shape(content):
            expected.append(
                (path, *shape, MODES_BY_CHANNEL_COUNT[shape[2]], int(np.prod(shape)))
            )
        elif content:
            expected.append((path, -1, -1, -1, -1, 0))
    assert_same_rows(images.tree_ingest(spark, data_dir), expected)


def test_recursive_validation(spark, data_dir):
    expected = []
    for path, content in load_file_contents(
        data_dir, r"(?i).*\.(jpg|jpeg|png)"
    ).items():
        is_png = content.startswith(PNG_SIGNATURE)
        if shape := get_image_shape(content):
            is_misnamed = is_png != path.lower().endswith("png")
            expected.append(
                (path, "valid", "png" if is_png else "jpeg", *shape, is_misnamed)
            )
        else:
            expected.append((path, "undecodable" if content else "empty", *[None] * 5))
    assert_same_rows(images.recursive_validation(spark, data_dir), expected)


def test_stream_ingest(spark, data_dir):
    photos = load_file_contents(data_dir, r"photos/.*\.(?i:jpg|jpeg|png)")
    expected = [
        (path, len(content), *shape)
        for path, content in photos.items()
        if (shape := get_image_shape(content))
    ]
    assert_same_rows(images.stream_ingest(spark, data_dir), expected)


def test_png_pixels(spark, data_dir):
    expected = [
        (
            path,
            *pixels.shape,
            MODES_BY_CHANNEL_COUNT[pixels.shape[2]],
            hashlib.sha256(to_bgr_bytes(pixels)).hexdigest(),
        )
        for path, content in load_file_contents(data_dir).items()
        if (pixels := decode_png(content)) is not None
    ]
    assert_same_rows(images.png_pixel_table(spark, data_dir), expected)


def test_folder_profile_counts(spark, data_dir):
    shapes_by_folder = defaultdict(list)
    for path, content in load_file_contents(data_dir).items():
        if shape := get_image_shape(content):
            shapes_by_folder[path.rpartition("/")[0]].append(shape)
    expected = []
    for folder, shapes in shapes_by_folder.items():
        heights, widths, channels = zip(*shapes)
        size_stats = (
            min(widths),
            max(widths),
            min(heights),
            max(heights),
            int(np.dot(heights, widths)),
        )
        expected.append((folder, len(shapes), channels.count(1), *size_stats))
    assert_same_rows(
        images.folder_profile(spark, data_dir).drop(
            "mean_red", "mean_green", "mean_blue"
        ),
        expected,
    )


def test_mean_colours_weight_pixels_equally(spark):
    grey = generate_random_pixels(3, 4, 1)
    rgb = generate_random_pixels(20, 10, 3) // [1, 2, 4]
    rgba = generate_random_pixels(5, 5, 4)
    files = [
        encode_png(grey),
        encode_png(rgb.astype(np.uint8)),
        encode_png(rgba),
        make_grey_jpeg(8, 8),
    ]
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [(f"f/{n}", None, content) for n, content in enumerate(files)],
    )
    pixels = [grey.repeat(3, axis=2), rgb, rgba[..., :3], np.full((8, 8, 3), 128)]
    expected = np.concatenate([image.reshape(-1, 3) for image in pixels]).mean(axis=0)
    assert profile_folders(decode_images(files_df)).first()[-3:] == pytest.approx(
        tuple(expected)
    )


def decoded(spark, files: list[bytes]) -> list[tuple | None]:
    rows = decode_images(
        create_df(
            spark, FILE_SCHEMA, [(str(n), None, file) for n, file in enumerate(files)]
        )
    ).collect()
    images_by_origin = {
        row.origin: (row.height, row.width, row.n_channels, row.mode, row.data)
        for row in rows
    }
    return [images_by_origin.get(str(index)) for index in range(len(files))]


def test_jpeg_validity_depends_on_pixel_data_not_end_marker(spark):
    jpeg = make_grey_jpeg(160, 200)
    with_extra_bytes = jpeg.replace(b"\xff\xdb", b"??\xff\xdb")
    complete = [jpeg, jpeg[:-1], jpeg[:-2], with_extra_bytes]
    truncated = [
        jpeg[:-3],
        jpeg[:-280] + b"\xff\xd9",
        with_extra_bytes[:-280] + b"\xff\xd9",
        jpeg[:150],
    ]
    assert (
        decoded(spark, complete + truncated)
        == [(160, 200, 3, 16, b"\x80" * 96_000)] * 4 + [None] * 4
    )


def test_progressive_jpeg_requires_all_scans(spark, large_sample_dir):
    uploads = run_sql(
        large_sample_dir,
        "SELECT content FROM file_uploads WHERE content IS NOT NULL ORDER BY upload_id",
    )
    jpeg = next(
        file
        for (file,) in uploads[1]
        if b"\xff\xc2\x00\x11" in file and file.endswith(b"\xff\xd9")
    )
    complete, no_end_marker, *truncated = decoded(
        spark, [jpeg, jpeg[:-2], jpeg[: jpeg.rindex(b"\xff\xda")], jpeg[:-4]]
    )
    assert complete and no_end_marker == complete and truncated == [None, None]


def test_png_channel_count_matches_header(spark):
    def make_pixel_row(*pixels):
        return np.array([pixels], np.uint8)

    files = [
        encode_png(make_pixel_row([1, 2, 3], [0, 0, 0]), b"tRNS" + bytes(6)),
        encode_png(make_pixel_row([7], [0]), b"tRNS" + bytes(2)),
        encode_png(make_pixel_row([7, 99], [8, 0]), colour_type=4),
        encode_png(
            make_pixel_row([1], [0]),
            b"PLTE" + bytes([1, 2, 3, 4, 5, 6]),
            b"tRNS" + bytes(1),
            colour_type=3,
        ),
    ]
    assert decoded(spark, files) == [
        (1, 2, 3, 16, bytes([3, 2, 1, 0, 0, 0])),
        (1, 2, 1, 0, bytes([7, 0])),
        (1, 2, 1, 0, bytes([7, 8])),
        (1, 2, 3, 16, bytes([6, 5, 4, 3, 2, 1])),
    ]


def test_table_is_decoded_once_without_shuffle_or_python_udf(spark, odd_dir):
    files_df = read_table(spark, odd_dir, "stored_files")
    plan = get_physical_plan(decode_images(files_df).filter("height > 2"))
    assert (
        plan.count("panewright_decode_image(") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
    assert count_read_and_shuffled_rows(
        spark, lambda: decode_images(files_df).collect()
    ) == (files_df.count(), 0)


def test_preview_reads_five_files_and_load_reads_each_file_once(
    database, tmp_path, monkeypatch
):
    photos_dir = tmp_path / "photos"
    log_dir = tmp_path / "opened"
    read_contents = file_tasks.read_contents
    for folder in (photos_dir, log_dir):
        folder.mkdir()
    for index in range(40):
        (photos_dir / f"{index}.jpg").write_bytes(
            make_grey_jpeg(8, 8) if index % 4 else b"text"
        )

    def logging_reader(root, batches):
        for batch in read_contents(root, batches):
            for _ in range(len(batch)):
                (log_dir / uuid.uuid4().hex).touch()
            yield batch

    monkeypatch.setattr(file_tasks, "read_contents", logging_reader)
    cli.main(["preview-images", "--pattern", f"{tmp_path}/ph*/*.jpg"])
    assert len(list(log_dir.iterdir())) == 5
    assert (
        validate_folder(str(photos_dir), database).filter("status = 'valid'").count()
        == 30
    )
    assert len(list(log_dir.iterdir())) == 5 + 40


def compute_expected_thumbnail(
    pixels: np.ndarray, size: int
) -> tuple[int, int, list[float]]:
    height, width, _ = pixels.shape
    thumb_height, thumb_width = (
        max(side * size // max(height, width, size), 1) for side in (height, width)
    )
    bins = defaultdict(list)
    for y, x in np.ndindex(height, width):
        bins[y * thumb_height // height, x * thumb_width // width].append(
            np.resize(pixels[y, x], 3)[::-1]
        )
    return (
        thumb_height,
        thumb_width,
        [
            value
            for position in sorted(bins)
            for value in np.mean(bins[position], axis=0)
        ],
    )


def test_thumbnails(spark, data_dir):
    union_sql = "SELECT file_path, upload_id, content FROM (FROM stored_files UNION ALL BY NAME FROM file_uploads)"
    files = {
        (path, upload_id): content
        for path, upload_id, content in run_sql(data_dir, union_sql)[1]
        if content
    }
    rows = images.thumbnail_table(spark, data_dir).collect()
    shapes = [
        (*key, *shape[:2])
        for key, content in files.items()
        if (shape := get_image_shape(content))
    ]
    is_progressive = {
        key: b"\xff\xc2\x00" in content and content[:1] == b"\xff"
        for key, content in files.items()
    }
    assert_same_rows([row[:4] for row in rows if not is_progressive[row[:2]]], shapes)
    for row in rows:
        assert len(row.pixels) == 3 * row.thumb_height * row.thumb_width
        if (
            row.height * row.width < 10**5
            and (pixels := decode_png(files[row[:2]])) is not None
        ):
            height, width, means = compute_expected_thumbnail(pixels, 16)
            assert row[4:] == (height, width, pytest.approx(means, abs=0.5))


def test_thumbnail_size_is_configurable(spark, database):
    files_df = create_df(
        spark, FILE_SCHEMA, [("wide", None, make_grey_jpeg(9, 100, channels=1))]
    )
    assert store_thumbnails(files_df, database, size=4).collect() == [
        ("wide", 9, 100, 1, 4, [128] * 12)
    ]


def test_preview(spark, data_dir, capsys):
    photo_paths = {
        path
        for path, content in load_file_contents(data_dir, PHOTO_PATH_PATTERN).items()
        if content
    }
    origins = [row.origin for row in images.origin_preview(spark, data_dir).collect()]
    assert (
        len(origins) == len(set(origins)) == min(5, len(photo_paths))
        and set(origins) <= photo_paths
    )
    assert "|    |-- nChannels: integer" in capsys.readouterr().out


def test_read_images_supports_single_file_glob_and_recursive_lookup(spark, tmp_path):
    pixels = generate_random_pixels(3, 2, 3)
    files = {
        "top [+é].png": encode_png(pixels),
        "a/one.png": encode_png(pixels),
        "a/bad.png": b"text",
        "a/b/two.png": encode_png(pixels),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    def read_heights(path, **options):
        rows = read_images(spark, f"{tmp_path}/{path}", **options).collect()
        return {
            row.image.origin.removeprefix(f"file:{tmp_path}/"): row.image.height
            for row in rows
        }

    assert read_images(spark, f"{tmp_path}/a/one.png").first().image[1:] == (
        3,
        2,
        3,
        16,
        to_bgr_bytes(pixels),
    )
    assert read_heights("*.png") == read_heights("top [+é].png") == {"top [+é].png": 3}
    assert read_heights("*/*.png") == {"a/one.png": 3, "a/bad.png": -1}
    assert read_heights("a", recursive=True, drop_invalid=True) == {
        "a/one.png": 3,
        "a/b/two.png": 3,
    }
    assert (
        read_heights("[a-c]/{one,b?d}.[!j]*")
        == read_heights("a")
        == {"a/one.png": 3, "a/bad.png": -1}
    )
    assert read_heights("nowhere/*.png") == {}


def test_classifier_assigns_duplicates_same_split_and_prediction(spark, data_dir):
    photos = {
        path: content
        for path, content in load_file_contents(data_dir, PHOTO_PATH_PATTERN).items()
        if get_image_shape(content)
    }
    rows = images.folder_classifier(spark, data_dir).collect()
    assert sorted((row.origin, row.label) for row in rows) == [
        (path, path.split("/")[1]) for path in sorted(photos)
    ]
    assert {row.prediction for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert len(
        {(photos[row.origin], row.split, row.prediction) for row in rows}
    ) == len(set(photos.values()))


def test_classifier_beats_majority_class_baseline_on_test_set(spark, large_sample_dir):
    test_rows = (
        images.folder_classifier(spark, large_sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    majority_count = max(Counter(row.label for row in test_rows).values())
    assert len(test_rows) >= 100
    assert sum(
        row.prediction == row.label for row in test_rows
    ) >= majority_count + 0.3 * len(test_rows)


def test_classifier_supports_many_classes(spark, database):
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [
            (f"{n}/a.png", None, encode_png(generate_random_pixels(2, 2, 3, n)))
            for n in range(900)
        ],
    )
    rows = classify_folders(decode_images(files_df), database).collect()
    train_labels = {row.label for row in rows if row.split == "train"}
    assert (
        len(rows) == 900
        and len(train_labels) >= 700
        and {row.prediction for row in rows} <= train_labels
    )
