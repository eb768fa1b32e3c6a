import os

from clicktable.plans import digits


def test_images_are_scaled_once_for_all_epochs(spark, tmp_path, monkeypatch):
    # made-up images: all pixels of one are alike
    rows = [(i, "train" if i < 8 else "test", i % 2, bytearray([100 * (i % 2)] * digits.PIXELS)) for i in range(10)]
    spark.createDataFrame(rows, "image_id long, split string, label long, pixels binary").write.parquet(str(tmp_path / "digit_images.parquet"))
    made, stage = [], digits.staged
    monkeypatch.setattr(digits, "staged", lambda df, name: made.append(df.count()) or stage(df, name))
    found = digits.train_digits(spark, str(tmp_path), epochs=2, iterations_per_epoch=1, checkpoint_dir=str(tmp_path / "saved"))
    assert [r["epoch"] for r in found.collect()] == [0, 1] and made == [10]
    assert {"epoch-0", "epoch-1", "model"} <= set(os.listdir(tmp_path / "saved"))
