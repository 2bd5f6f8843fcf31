"""Named jobs over a folder of Parquet tables, for the command line.

Each job reads its table(s) from ``<base_dir>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loomstat.plans import (bank, book_search, books, friends, posts, review_history, review_models,
                            reviews, territory, text_models, wine)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "region-counts": territory.count_per_region_from,
    "region-mean-population": territory.mean_population_per_region_from,
    "region-summary": territory.region_summary_from,
    "friends-mean-by-age": friends.mean_by_age_from,
    "friends-age-summary": friends.age_summary_from,
    "book-top-words": books.top_words_from,
    "book-top-words-per-book": books.top_words_per_book_from,
    "book-word-counts": books.word_counts_from,
    "book-word-frequency": books.word_frequency_from,
    "book-word-total": books.word_total_from,
    "wine-us-sample": wine.us_sample_from,
    "wine-count-per-country": wine.count_per_country_from,
    "wine-complete-rows": wine.complete_rows_from,
    "wine-points-by-variety": wine.points_by_variety_from,
    "wine-price-quantiles": wine.price_quantiles_by_country_from,
    "wine-cluster-sizes": text_models.wine_cluster_sizes_from,
    "wine-clusters-by-country": text_models.wine_clusters_by_country_from,
    "review-tokens": reviews.review_tokens_from,
    "review-token-counts": reviews.review_token_counts_from,
    "review-vocabulary": reviews.review_vocabulary_from,
    "review-term-counts": reviews.review_term_counts_from,
    "review-term-idf": reviews.review_term_idf_from,
    "review-tfidf": reviews.review_tfidf_from,
    "review-top-bigrams": reviews.top_bigrams_from,
    "review-top-words-per-category": reviews.top_words_per_category_from,
    "review-top-products": reviews.top_products_from,
    "review-rating-by-category": reviews.rating_by_category_from,
    "review-token-count-quantiles": reviews.token_count_quantiles_from,
    "review-cluster-sizes": text_models.review_cluster_sizes_from,
    "review-cluster-top-terms": text_models.review_cluster_top_terms_from,
    "review-cluster-samples": text_models.review_cluster_samples_from,
    "review-topic-mixtures": text_models.review_topic_mixtures_from,
    "review-sentiment": review_models.review_sentiment_scores_from,
    "review-recommendations": review_models.review_recommendations_from,
    "post-hashtags": posts.post_hashtags_from,
    "post-text-flattened": posts.post_text_flattened_from,
    "post-location-label": posts.post_location_label_from,
    "posts-in-box": posts.posts_in_box_from,
    "hashtag-window-counts-60s": posts.hashtag_window_counts_60s_from,
    "hashtag-window-counts-10s": posts.hashtag_window_counts_10s_from,
    "hashtag-window-top20": posts.hashtag_window_top20_from,
    "hashtag-window-distinct": posts.hashtag_window_distinct_from,
    "hashtag-window-distinct-approx": posts.hashtag_window_distinct_approx_from,
    "hashtag-totals": posts.hashtag_totals_from,
    "posts-per-user-window": posts.posts_per_user_window_from,
    "hashtag-top": posts.hashtag_top_from,
    "hashtag-top-approx": posts.hashtag_top_approx_from,
    "bank-category-indexes": bank.category_indexes_from,
    "bank-one-hot": bank.one_hot_from,
    "bank-feature-vectors": bank.feature_vectors_from,
    "bank-train-test-split": bank.train_test_split_from,
    "bank-holdout-scores": bank.holdout_scores_from,
    "bank-score-auc": bank.score_auc_from,
    "bank-grid-metrics": bank.grid_metrics_from,
    "hashtag-centrality": posts.hashtag_centrality_from,
    "post-density": posts.post_density_from,
    "book-passage-search": book_search.passage_search_from,
    "product-rating-shifts": review_history.rating_shifts_from,
    "review-customer-cohorts": review_history.customer_cohorts_from,
    "bank-campaign-gains": bank.campaign_gains_from,
    "bank-best-setting": bank.best_setting_from,
}
