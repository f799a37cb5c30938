"""Benchmark items that are short, or stand late in texts with unusual spaces."""

from fleetlens.llm import decontaminate


def test_short_and_late_items_are_found(spark):
    # Invented texts and items.
    filler = [f"filler{k % 97} text{k % 89}" for k in range(400)]
    long_item = "Which of these seven rivers crosses the old border twice before it turns north and meets the cold sea at last"
    items = spark.createDataFrame([(1, "Who painted the blue horse?"), (2, "How many moons circle the outer planet Zorb today?"),
                                   (3, long_item), (4, "Name the tallest tower here.")], "item_id long, text string")
    texts = {1: [*filler, "who painted the blue horse", *filler], 2: [*filler, f"«{'How many moons circle the outer planet Zorb today?'}»"],
             3: [*("mot\u00a0:" for _ in range(300)), *filler, long_item, *filler], 4: filler,
             5: ["The horse was blue, and who", *filler, "painted"], 6: None}
    docs = spark.createDataFrame([(k, t and " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 2): 1.0, (3, 3): 1.0}
