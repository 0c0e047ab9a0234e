"""Hand-written synthetic test URLs on reserved example domains."""

# Gambling, pharmacy spam, adult content, advertising and tracking, piracy, phishing and prize scams.
BLOCKED_URLS = """
    https://www.royalcasino.example/en/welcome-bonus
    http://casino-nights.example.net/de/4471.html
    https://m.lucky7casino.test/
    https://blog.harwick.example.org/best-online-casino-bonus
    http://pokerking.example.com/fr/tables/88
    https://www.texas-poker-club.test/join
    https://orlando.example/live-poker/deposit-bonus
    http://megaslots.example.org/es/7310
    https://m.slots-jackpot.example/play
    https://www.brimley.example.net/free-spins/slots.html
    https://jackpotcity.test/en/2205/
    http://quenby.example.com/jackpot/free-spins
    https://www.sure-bets.example.org/en/902
    http://bets24.example/odds/today
    https://m.sportsbetting.example.net/de/odds
    https://tallis.test/betting-odds/best-bets
    https://cheap-pills.example/order
    http://www.bluepills24.example.net/fr/6120.html
    https://dietpills.test/es/318
    https://blog.fenwick.example.com/buy-cheap-viagra
    http://viagra-direct.example.org/en/57
    https://m.generic-viagra-cialis.test/
    https://www.marlow.example/cialis-no-prescription
    http://ashgrove.example.net/pills/no-prescription.html
    https://xxx-tube.example/videos/5531
    http://www.hotxxx.example.org/de/1984
    https://m.kelder.test/xxx/gallery/12
    https://freeporn.example.net/en/8830.html
    http://porn-clips.test/latest
    https://www.dunmore.example.com/porn/videos
    https://vip-escorts.example/fr/3302
    http://blog.cityescort.example.org/
    https://selby.test/escort-girls/7
    https://livesexcams.example.net/es/611/
    http://m.sexcam-girls.example/room/40
    https://www.torvald.example.org/sexcams/live
    https://adserver.corvin.example/serve/300x250
    http://eu.adserver7.example.net/en/1
    https://pell.test/adserver/banner/728x90
    https://ads.brightmedia.example.org/banner/9921
    http://m.popup-ads.example/de/4410
    https://ads-network.test/click/77120
    https://www.clicktrack.example.com/redirect/551
    http://track.hollis.example.net/pixel.gif
    https://ad-tracker.example/pixel/1x1.gif
    https://wexford.example.org/affiliate/click/redirect
    https://torrentbay.example/movies/2291
    http://www.fast-torrents.example.net/fr/7745.html
    https://m.alder.test/torrent/full-movie-free
    https://warez-zone.example.org/es/140
    http://blog.bestwarez.example/
    https://norcott.example.com/warez/cracked-games
    https://www.keygen-world.test/en/6093
    http://crackedapps.example.net/keygen
    https://ilford.example/cracked/serial-keygen.zip
    https://secure-login-verify.example/account
    http://www.verify-your-account.example.org/de/12
    https://m.bank-verify.test/signin/confirm-password
    https://blog.ormsby.example.net/wp-includes/verify-account.php
    http://garrick.example.com/account-suspended/confirm-password
    https://account-suspended.example/login.php
    https://www.claim-your-prize.test/winner
    http://prizewinner.example.org/en/3377
    https://m.lathom.example/you-won/claim-prize
    https://free-bitcoin.example.net/giveaway
    http://crypto-giveaway.test/fr/905.html
    https://www.stanmer.example.com/bitcoin-giveaway/claim
    https://lottery-winner.example/es/48
    http://blog.megalottery.example.org/tickets
    https://redcar.test/lottery/you-won
"""

# Reference, news, education, software, health, shopping, hobbies, and sites with no topic keywords.
ALLOWED_URLS = """
    https://en.encyclopedia.example/wiki/Coral_reef
    http://www.dictionary.example.org/fr/8812.html
    https://alphabet-games.example.net/letters/b
    https://m.citylibrary.test/catalogue/5531
    https://www.tibet-history.example.com/en/articles/31
    http://archive.museum.example/collections/maps
    https://atlas.example.org/de/2207
    https://blog.etymology.example.net/between-and-among
    https://www.morningpost.example/news/2021/04/harbour-reopens
    http://m.dailyherald.example.com/es/7741
    https://weather.test/forecast/today
    https://www.essex-gazette.example.org/sport/results
    http://radio.example.net/programmes/live
    https://roads.council.example/closures/latest
    https://blog.headlines.test/en/4402.html
    https://www.bookreview.example.com/literary-prizes/shortlist
    https://adult-education.example.org/courses/pottery
    http://www.college.example/adult-learners/join
    https://physics.university.test/lectures/optics.pdf
    https://m.mathclub.example.net/fr/119
    https://languages.example.com/es/lessons/12
    http://blog.teachers.example/time-slots-for-parents
    https://www.scienceweek.example.org/videos/volcanoes
    https://journal.test/volume/48/issue/2
    https://tracker.openproject.example/issues/9921
    http://docs.example.net/en/latest/install.html
    https://downloads.editor.test/releases/3.2.zip
    https://www.webserver-guide.example.org/proxy
    https://forum.example.com/threads/6120
    http://m.pixelart.example/gallery/40
    https://blog.keyboard.example.net/de/551
    https://code.test/cryptography/manual
    https://www.diabetes.example.org/living-well
    http://clinic.example/appointments
    https://m.nutrition.example.net/recipes/lentil-soup
    https://pillows.example.com/shop/linen
    https://www.caterpillars.test/species/77
    http://blog.better-sleep.example/en/3302
    https://hospital.example.org/es/visiting-hours
    https://www.firstaid.example.net/fr/6093/
    https://hardware-store.example/tools/hammers
    http://www.bakery.test/breads/sourdough
    https://m.bicycles.example.com/de/8830.html
    https://beads.example.org/order/glass
    https://www.railway.example.net/tickets/timetable
    http://farmers-market.example/stalls
    https://blog.furniture.test/oak-tables
    https://www.credit-union.example.com/savings/rates
    https://soundtracks.example.org/albums/1984
    http://m.chessclub.example/games/2291
    https://www.gardening.test/red-hot-poker-plants
    https://hiking.example.net/coast-path/map
    https://blog.birdwatching.example.com/en/905
    http://www.theatre.example/plays/the-nutcracker
    https://filmsociety.example.org/movies/reviews
    https://m.football.test/girls-league/fixtures
    https://www.knitting.example.net/free-patterns
    http://astronomy.example.com/fr/140.html
    https://blog.sailing.example/harbour-escort-boats
    https://photography.test/es/7310/
    https://www.ellery.example.org/
    http://m.thornbury.example.net/en/4471
    https://blog.anselm.example.com/de/318.html
    https://whitlock.example/about
    https://www.nerina.test/fr/2205
    http://ostrander.example.org/es/57.html
    https://m.hathern.example/contact
    https://blog.edendale.example.net/2020/11/a-quiet-week
    https://www.quillon.example.com/en/611
    http://inverness.test/de/3377/
    https://m.reston.example.org/fr/48
    https://tindall.example.net/es/9054
    https://blog.lyndon.example/index.php
    http://www.shearer.example.net/de/7263.html
    https://oundle.example.com/team
    https://m.stirling.test/en/5096.html
    https://www.arden.example.org/es/1630
    http://blog.bexley.example.org/fr/8425/
    https://ingram.example/privacy
    https://m.yarrow.example.com/
    https://www.calloway.test/help/my-account
    http://penrose.example.net/en/2748.html
    https://blog.verity.example/notes/12
    https://zeller.example.org/de/6817
    https://www.mossley.example.net/fr/3951
    http://m.jardine.example/events/summer-fair
    https://dorian.test/es/4286.html
    https://blog.upton.example.com/archive
    https://www.halden.example/de/9372/
    http://rowntree.example.org/en/1509
"""
