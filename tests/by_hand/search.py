"""Brute-force reference implementations of the text search jobs."""

import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import regex

from reelfold.functions.stemming import search_term
from reelfold.jobs.sql import load_sql
from reelfold.jobs.state import LAST_SYNCED
from reelfold.schemas import ROLES, TEXT_FIELDS
from tests.compare import run_sql, read_table_records


@cache
def positioned(text):
    tokens = regex.findall(r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*", text or "")
    return {
        pos: term
        for pos, term in enumerate(map(search_term, tokens))
        if term is not None
    }


def texts(document, field):
    return (
        [document[field]]
        if field in ("title", "description")
        else document[field] or []
    )


def count_terms(*values):
    return Counter(term for text in values for term in positioned(text).values())


def inputs(folder, endpoint):
    requests = read_table_records(folder, "search_requests")
    return read_table_records(folder, "movies_index"), [
        r for r in requests if r["endpoint"] == endpoint
    ]


def best(request, scores, name):
    top_ids = sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))[
        :10
    ]
    for rank, doc_id in enumerate(top_ids, 1):
        yield {
            "request_id": request["request_id"],
            "rank": rank,
            "id": doc_id,
            name: scores[doc_id],
        }


def analyze_text(folder):
    for document in read_table_records(folder, "movies_index"):
        for field in TEXT_FIELDS:
            for item_index, text in enumerate(texts(document, field)):
                for position, term in positioned(text).items():
                    location = dict(field=field, item=item_index, position=position)
                    yield dict(id=document["id"], term=term, **location)


def compute_field_term_stats(documents, field):
    term_counts = {
        document["id"]: count_terms(*texts(document, field)) for document in documents
    }
    non_empty = {doc_id: terms for doc_id, terms in term_counts.items() if terms}
    return non_empty, Counter(term for terms in non_empty.values() for term in terms)


def term_frequencies(folder):
    return term_table(read_table_records(folder, "movies_index"))


def refresh_term_table(folder):
    films = read_table_records(folder, "film_work")
    changed = {
        film["id"]: film
        for film in films
        if (film["modified"], film["id"]) > LAST_SYNCED
    }
    documents = read_table_records(folder, "movies_index")
    return term_table(
        [document | changed.get(document["id"], {}) for document in documents]
    )


def term_table(documents):
    for field in TEXT_FIELDS:
        term_counts, doc_freq = compute_field_term_stats(documents, field)
        for doc_id, terms in term_counts.items():
            for term, tf in terms.items():
                stats = dict(
                    tf=tf,
                    field_length=terms.total(),
                    df=doc_freq[term],
                    field_docs=len(term_counts),
                )
                yield dict(field=field, term=term, id=doc_id, **stats)


def match_documents(folder):
    for request, scores in compute_bm25_scores(*inputs(folder, "match")):
        yield from best(request, scores, "score")


def sync_then_search(folder):
    documents = run_sql(load_sql("sync_then_dump"), folder).to_pylist()
    titles = {document["id"]: document["title"] for document in documents}
    for request, scores in compute_bm25_scores(documents, inputs(folder, "match")[1]):
        for hit in best(request, scores, "score"):
            yield hit | {"title": titles[hit["id"]], "total_hits": len(scores)}


def compute_bm25_scores(documents, requests):
    field_stats = [compute_field_term_stats(documents, field) for field in TEXT_FIELDS]
    for request in requests:
        scores = {}
        for term_counts, doc_freq in field_stats:
            avg_length = sum(terms.total() for terms in term_counts.values()) / max(
                1, len(term_counts)
            )
            for doc_id, terms in term_counts.items():
                term_scores = [
                    math.log(
                        1
                        + (len(term_counts) - doc_freq[term] + 0.5)
                        / (doc_freq[term] + 0.5)
                    )
                    * (2.2 * terms[term])
                    / (terms[term] + 1.2 * (0.25 + 0.75 * terms.total() / avg_length))
                    for term in positioned(request["query_text"]).values()
                    if term in terms
                ]
                if term_scores:
                    scores[doc_id] = max(sum(term_scores), scores.get(doc_id, 0))
        yield request, scores


def related_films(folder):
    documents, requests = inputs(folder, "related")
    term_counts, doc_freq = compute_field_term_stats(documents, "description")
    vectors = {}
    for doc_id, terms in term_counts.items():
        weights = {
            term: tf * math.log(1 + len(term_counts) / doc_freq[term])
            for term, tf in terms.items()
        }
        norm = math.hypot(*weights.values())
        vectors[doc_id] = {term: weight / norm for term, weight in weights.items()}
    for request in requests:
        target = vectors.get(request["target_id"], {})
        scores = {
            doc_id: sum(target[term] * candidate[term] for term in shared_terms)
            for doc_id, candidate in vectors.items()
            if doc_id != request["target_id"]
            and (shared_terms := target.keys() & candidate.keys())
        }
        yield from best(request, scores, "similarity")


def hits(documents, request):
    query_terms = set(count_terms(request["query_text"]))
    for document in documents:
        all_texts = [text for field in TEXT_FIELDS for text in texts(document, field)]
        if any(
            query_terms.intersection(positioned(text).values()) for text in all_texts
        ):
            yield document


def passes_filters(document, request):
    rating = document["imdb_rating"]
    min_rating = request["min_rating"]
    max_rating = request["max_rating"]
    return (
        (request["genre"] is None or request["genre"] in (document["genres"] or []))
        and (min_rating is None or (rating is not None and rating >= min_rating))
        and (max_rating is None or (rating is not None and rating <= max_rating))
    )


def filtered_search(folder):
    documents, requests = inputs(folder, "match")
    for request in requests:
        matches = [
            document
            for document in hits(documents, request)
            if passes_filters(document, request)
        ]
        matches.sort(
            key=lambda d: (d["imdb_rating"] is None, -(d["imdb_rating"] or 0), d["id"])
        )
        for rank, document in enumerate(matches[:50], 1):
            output_fields = {
                name: document[name] for name in ("id", "title", "imdb_rating")
            }
            yield dict(
                request_id=request["request_id"],
                rank=rank,
                total_hits=len(matches),
                **output_fields,
            )


def search_facets(folder):
    documents, requests = inputs(folder, "match")
    for request in requests:
        ratings_by_genre = defaultdict(list)
        for document in hits(documents, request):
            for genre in set(document["genres"] or []) - {None} or [None]:
                ratings_by_genre[genre].append(document["imdb_rating"])
        for genre, ratings in ratings_by_genre.items():
            non_null_ratings = [rating for rating in ratings if rating is not None]
            mean_rating = fmean(non_null_ratings) if non_null_ratings else None
            facet = dict(genre=genre, hits=len(ratings), mean_rating=mean_rating)
            yield dict(request_id=request["request_id"], **facet)


def phrase_search(folder):
    documents, requests = inputs(folder, "phrase")
    for request in requests:
        phrase = positioned(request["query_text"])
        for document in documents if phrase else []:
            for field in ("title", "description"):
                field_terms = positioned(document[field])
                count = sum(
                    all(
                        field_terms.get(start + pos - min(phrase)) == term
                        for pos, term in phrase.items()
                    )
                    for start in field_terms
                )
                if count:
                    hit = dict(id=document["id"], field=field, occurrences=count)
                    yield dict(request_id=request["request_id"], **hit)


def match_nested(folder):
    documents, requests = inputs(folder, "nested")
    for request in requests:
        for document in documents if request["role"] in ROLES else []:
            count = sum(
                person is not None
                and request["target_id"] in (None, person["id"])
                and (
                    request["query_text"] is None
                    or bool(
                        count_terms(request["query_text"]) & count_terms(person["name"])
                    )
                )
                for person in document[f"{request['role']}s"] or []
            )
            if count:
                yield dict(
                    request_id=request["request_id"], id=document["id"], people=count
                )


@cache
def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def fuzzy_title_search(folder):
    documents, requests = inputs(folder, "fuzzy")
    for request in requests:
        query = (request["query_text"] or "").lower()
        max_edits = 0 if len(query) <= 2 else 1 if len(query) <= 5 else 2
        for document in documents if query else []:
            words = regex.findall(r"[\p{L}\p{N}]+", document["title"] or "")
            min_distance = min(
                (edit_distance(query, word.lower()) for word in words), default=math.inf
            )
            if min_distance <= max_edits:
                hit = dict(
                    id=document["id"], title=document["title"], distance=min_distance
                )
                yield dict(request_id=request["request_id"], **hit)


def update_term_index(folder):
    index = {
        document["id"]: document
        for document in read_table_records(folder, "movies_index")
    }
    for film in read_table_records(folder, "film_work"):
        if film["id"] in index and (film["modified"], film["id"]) > LAST_SYNCED:
            for field in ("title", "description"):
                old = count_terms(index[film["id"]][field])
                new = count_terms(film[field])
                for term in (old - new) + (new - old):
                    counts = dict(old_tf=old[term], new_tf=new[term])
                    yield dict(id=film["id"], field=field, term=term, **counts)


def stream_search_alerts(folder):
    edits = {
        edit["seq"]: edit for edit in read_table_records(folder, "catalog_edits")
    }.values()
    for request in inputs(folder, "match")[1]:
        query_terms = set(count_terms(request["query_text"]))
        for edit in edits if query_terms else []:
            is_film_insert = (edit["entity"], edit["op"]) == ("film_work", "insert")
            if is_film_insert and query_terms <= set(
                count_terms(edit["title"], edit["description"])
            ):
                output_fields = {
                    name: edit[name] for name in ("seq", "target_id", "title")
                }
                yield dict(request_id=request["request_id"], **output_fields)
