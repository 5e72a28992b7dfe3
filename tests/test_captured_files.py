"""Tests for auditing captured image files and publishing them from a folder on disk."""

import os

from py4j.protocol import Py4JJavaError

from streamlens.operators import frames
from streamlens.plans import video
from streamlens.sources.frame_folders import stream_frame_folder
from streamlens.sources.topics import FileTopic
from streamlens.streaming.producers import publish_frames
from tests.support import assert_rows_equal, at, read_rows, create_df


def decode_image_size(spark, content: bytes) -> tuple:
    """Fully decode an image with Java ImageIO and return (is_decodable, width, height)."""
    try:
        image = spark._jvm.javax.imageio.ImageIO.read(
            spark._jvm.java.io.ByteArrayInputStream(content)
        )
    except Py4JJavaError:
        image = None
    return (True, image.getWidth(), image.getHeight()) if image else (False, None, None)


def encode_image(spark, width: int, height: int, image_type: str) -> bytes:
    image_class = spark._jvm.java.awt.image.BufferedImage
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    spark._jvm.javax.imageio.ImageIO.write(
        image_class(width, height, getattr(image_class, image_type)),
        "jpg",
        output_stream,
    )
    return bytes(output_stream.toByteArray())


def test_audit_matches_full_decoder(spark, sample_dir):
    files = read_rows(sample_dir, "frame_files")
    expected = [
        (file["file_path"], *decode_image_size(spark, file["file_content"]))
        for file in files
    ]
    assert {row[1] for row in expected} == {True, False}
    assert_rows_equal(video.frame_decode_audit(spark, sample_dir), expected)


def test_audit_rejects_files_truncated_before_pixel_data(spark):
    grayscale_jpeg = encode_image(spark, 300, 2, "TYPE_BYTE_GRAY")
    rgb_jpeg = encode_image(spark, 9, 17, "TYPE_INT_RGB")
    pixel_data_offset = grayscale_jpeg.index(b"\xff\xda") + 10
    valid_files = {
        "grey": grayscale_jpeg,
        "colour": rgb_jpeg,
        "padded": grayscale_jpeg[:2] + b"\xff" + grayscale_jpeg[2:],
    }
    truncated_files = {
        f"cut-{length}": grayscale_jpeg[:length]
        for length in range(pixel_data_offset + 1)
    }
    files = create_df(
        spark,
        "file_path string, file_content binary",
        [*valid_files.items(), *truncated_files.items()],
    )
    expected_valid = [
        ("grey", True, 300, 2),
        ("colour", True, 9, 17),
        ("padded", True, 300, 2),
    ]
    assert_rows_equal(
        frames.audit_jpeg_files(files),
        expected_valid + [(name, False, None, None) for name in truncated_files],
    )


def write_frame_file(root, path: str, seconds: float) -> None:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(file.name.encode())
    os.utime(file, ns=(round(at(seconds).timestamp() * 1000) * 10**6,) * 2)


def get_published_frames(spark, tmp_path, fps: int):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    publish_frames(
        stream_frame_folder(spark, str(tmp_path / "captures")),
        topic,
        str(tmp_path / "job"),
        fps=fps,
    )
    decoded_frames = frames.decode(topic.replay()).select(
        "record_key", *frames.leading_frame_columns()
    )
    return decoded_frames.select("record_key", "stream_id", "produced_at", "frame")


def test_frames_are_published_once_and_rate_limited(spark, tmp_path):
    root = tmp_path / "captures"
    for path, seconds in [
        ("a=b %c/1.jpg", 0),
        ("a=b %c/2.jpg", 0.01),
        ("a=b %c/3.txt", 1),
        ("z/4.JPEG", 0.01),
    ]:
        write_frame_file(root, path, seconds)
    initial_frames = [
        (b"a=b %c", "a=b %c", at(0), b"1.jpg"),
        (b"z", "z", at(0.01), b"4.JPEG"),
    ]
    assert_rows_equal(get_published_frames(spark, tmp_path, 30), initial_frames)
    assert_rows_equal(get_published_frames(spark, tmp_path, 30), initial_frames)

    month_seconds = 30 * 86_400
    for path, seconds in [
        ("z/same-slot.jpg", 0.02),
        ("z/5.jpg", 0.5),
        ("z/old.jpg", -month_seconds),
    ]:
        write_frame_file(root, path, seconds)
    new_frames = [
        (b"z", "z", at(0.5), b"5.jpg"),
        (b"z", "z", at(-month_seconds), b"old.jpg"),
    ]
    assert_rows_equal(
        get_published_frames(spark, tmp_path, 30), initial_frames + new_frames
    )


def test_zero_fps_disables_rate_limit(spark, tmp_path):
    for name in ("1.jpg", "2.jpg"):
        write_frame_file(tmp_path / "captures", f"a/{name}", 0)
    assert get_published_frames(spark, tmp_path, 0).count() == 2
